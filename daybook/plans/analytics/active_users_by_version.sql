WITH active AS (
    SELECT * FROM customer_master
    WHERE system_status = 'Live' AND internal_test_tagging IS NULL AND customer_id IS NOT NULL
      AND device_id IS NOT NULL
      AND device_id NOT IN (SELECT device_id FROM app_uninstalls WHERE device_id IS NOT NULL)
),
numbered AS (
    SELECT customer_id, app_version,
        CASE WHEN regexp_full_match(app_version, '(0|[1-9][0-9]{0,3})(\.(0|[1-9][0-9]{0,3})){2}')
            THEN string_split(app_version, '.')::INT[] END AS numbers
    FROM active
),
versions AS (
    SELECT app_version, numbers, count(DISTINCT customer_id) AS users FROM numbered GROUP BY ALL
)
SELECT app_version, users,
    CASE WHEN app_version IS NOT NULL THEN
        (SELECT count(DISTINCT customer_id) FROM numbered n WHERE n.app_version >= v.app_version)
    END AS at_least_text,
    CASE WHEN numbers IS NOT NULL THEN
        (SELECT count(DISTINCT customer_id) FROM numbered n WHERE n.numbers >= v.numbers)
    END AS at_least_numeric
FROM versions v
