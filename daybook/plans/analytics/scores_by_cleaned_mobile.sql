WITH live AS (
    SELECT * FROM customer_master WHERE system_status = 'Live' AND internal_test_tagging IS NULL
),
lines AS (
    SELECT * EXCLUDE (body), unnest(regexp_split_to_array(body, '\r?\n')[1:]) AS line
    FROM landed_files WHERE feed = 'score_master'
),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: nullif(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
    ) AS cells
    FROM lines WHERE line <> ''
),
scored AS (
    SELECT row_number() OVER () AS line_id, cells[1] AS mobile,
        try_strptime(cells[2], '%Y-%m-%d %H:%M:%S')::DATE AS score_date
    FROM records
    WHERE regexp_full_match(cells[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND score_date IS NOT NULL
)
SELECT score_date, count(DISTINCT line_id) AS score_lines, count(customer_id) AS scores,
    count(DISTINCT customer_id) AS customers, count(*) FILTER (customer_id IS NULL) AS unmatched
FROM scored LEFT JOIN (SELECT * FROM live WHERE customer_id IS NOT NULL)
    ON mobile = replace(mobile_number, 'Deleted', '')
GROUP BY score_date
