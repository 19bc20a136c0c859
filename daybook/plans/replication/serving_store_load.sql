WITH profiles (table_name, row_count, fields, counts) AS (
    SELECT 'customer_master', (SELECT count(*) FROM customer_master),
        (SELECT list([column_name, column_type]) FROM (DESCRIBE customer_master)),
        list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM customer_master)
    UNION ALL
    SELECT 'customer_profile', (SELECT count(*) FROM customer_profile),
        (SELECT list([column_name, column_type]) FROM (DESCRIBE customer_profile)),
        list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM customer_profile)
    UNION ALL
    SELECT 'payment_transactions', (SELECT count(*) FROM payment_transactions),
        (SELECT list([column_name, column_type]) FROM (DESCRIBE payment_transactions)),
        list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM payment_transactions)
),
audit AS (
    SELECT table_name, generate_subscripts(fields, 1)::INT AS ordinal, unnest(fields) AS field,
        row_count, unnest(counts) AS filled
    FROM profiles
)
SELECT table_name, ordinal, field[1] AS column_name,
    CASE WHEN field[2] IN ('INTEGER', 'BIGINT') THEN 'BIGINT'
         WHEN field[2] = 'DOUBLE' THEN 'DOUBLE PRECISION'
         WHEN field[2] LIKE 'DECIMAL%)' THEN 'NUMERIC'
         WHEN field[2] IN ('BOOLEAN', 'DATE', 'TIMESTAMP') THEN field[2]
         ELSE 'TEXT' END AS target_type,
    row_count, filled
FROM audit
