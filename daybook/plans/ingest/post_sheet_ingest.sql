WITH chosen AS (
    SELECT account_id, file_updated::DATE AS loaded_date, body FROM landed_files
    WHERE feed = 'post_sheet'
    QUALIFY row_number() OVER (
        PARTITION BY account_id, loaded_date ORDER BY filename, file_id DESC
    ) = 1
),
sheets AS (
    SELECT * FROM chosen
    WHERE regexp_split_to_array(body, '\r?\n')[2] = 'Post title,Post link,Post type,'
        || 'Created date,Impressions,Views (video),Likes,Engagement rate (pct)'
),
lines AS (
    SELECT * EXCLUDE (body), unnest(regexp_split_to_array(body, '\r?\n')[3:]) AS line
    FROM sheets
),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: nullif(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
    ) AS cells
    FROM lines WHERE line <> ''
)
SELECT account_id, loaded_date,
    if(regexp_full_match(coalesce(cells[1], ''), '[\p{Z}\t-\r\x{85}]*'), 'vote', cells[1])
        AS post_title,
    coalesce(cells[2], '0') AS post_link, coalesce(cells[3], '0') AS post_type,
    coalesce((CASE WHEN regexp_full_match(cells[4], '\d\d/\d\d/\d{4}')
        THEN try_strptime(cells[4], '%m/%d/%Y')::DATE END)::VARCHAR, '0') AS created_date,
    coalesce(cells[5], '0') AS impressions, coalesce(cells[6], '0') AS views_video,
    coalesce(cells[7], '0') AS likes, coalesce(cells[8], '0') AS engagement_rate_pct
FROM records
