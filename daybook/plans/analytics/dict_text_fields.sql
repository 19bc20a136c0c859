-- Exchanging the quotes is enough for answers that have no quotes inside their strings.
WITH entries AS (
    SELECT * FROM customer_data
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_at DESC) = 1
),
answers AS (SELECT id, replace(response, '''', '"') AS answer FROM entries WHERE category_id = 88),
parsed AS (
    SELECT id, CASE WHEN json_valid(answer) AND trim(answer) LIKE '{%' THEN answer END AS fields
    FROM answers
)
SELECT id, fields IS NOT NULL AS readable,
    CASE WHEN regexp_full_match(fields ->> '$.amount', '[+-]?(\d+\.?\d*|\.\d+)')
        THEN (fields ->> '$.amount')::DOUBLE END AS amount,
    try(make_date(
        (fields ->> '$.start.year')::INT, (fields ->> '$.start.month')::INT,
        (fields ->> '$.start.day')::INT
    )) AS start_date,
    strftime(start_date, '%d-%m-%Y') AS start_text
FROM parsed
