WITH allowed (feed, header) AS (
    VALUES ('policy_evaluation', 'Policy Id,User Code,Plan Name,Cover in Lakh,Start Date'),
        ('term_plans', 'Plan Id,Plan Name,Max Entry Age'), ('rider_terms', NULL)
),
exports AS (
    SELECT feed, body FROM landed_files JOIN allowed USING (feed)
    WHERE regexp_split_to_array(body, '\r?\n')[1] = header
),
lines AS (
    SELECT * EXCLUDE (body), unnest(regexp_split_to_array(body, '\r?\n')[2:]) AS line
    FROM exports
),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: nullif(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
    ) AS cells
    FROM lines WHERE line <> ''
),
headers AS (
    SELECT feed, string_split(replace(header, ' ', '_'), ',') AS names
    FROM allowed SEMI JOIN exports USING (feed)
),
named AS (
    SELECT feed, generate_subscripts(names, 1)::INT AS ordinal, unnest(names) AS column_name
    FROM headers
)
SELECT feed AS table_name, ordinal, column_name, count(line) AS row_count,
    count(cells[ordinal]) AS filled, count(DISTINCT cells[ordinal]) AS distinct_values,
    true AS loaded
FROM named LEFT JOIN records USING (feed) GROUP BY feed, ordinal, column_name
UNION ALL
SELECT feed, 0, NULL, NULL, NULL, NULL, false FROM allowed ANTI JOIN exports USING (feed)
