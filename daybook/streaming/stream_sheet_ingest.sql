WITH sheets AS (
    SELECT *, coalesce(
        regexp_split_to_array(body, '\r?\n')[2] = 'Post title,Post link,Post type,'
        || 'Created date,Impressions,Views (video),Likes,Engagement rate (pct)', false
    ) AS accepted
    FROM landed_files WHERE feed = 'post_sheet'
),
lines AS (
    SELECT * EXCLUDE (body), unnest(regexp_split_to_array(body, '\r?\n')[3:]) AS line
    FROM sheets WHERE accepted
),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: nullif(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
    ) AS cells
    FROM lines WHERE line <> ''
)
SELECT file_id, s.account_id, s.accepted, count(line) AS posts,
    count(line) FILTER (regexp_full_match(coalesce(cells[1], ''), '[\p{Z}\t-\r\x{85}]*'))
        AS untitled,
    coalesce(
        sum(TRY_CAST(cells[5] AS BIGINT)) FILTER (regexp_full_match(cells[5], '[+-]?[0-9]+')), 0
    )::BIGINT AS impressions,
    min(CASE WHEN regexp_full_match(cells[4], '\d\d/\d\d/\d{4}')
        THEN try_strptime(cells[4], '%m/%d/%Y')::DATE END) AS first_post_date
FROM sheets s LEFT JOIN records USING (file_id) GROUP BY ALL
