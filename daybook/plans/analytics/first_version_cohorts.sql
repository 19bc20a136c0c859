WITH active AS (
    SELECT * FROM customer_master
    WHERE system_status = 'Live' AND internal_test_tagging IS NULL AND customer_id IS NOT NULL
      AND device_id IS NOT NULL
      AND device_id NOT IN (SELECT device_id FROM app_uninstalls WHERE device_id IS NOT NULL)
),
seen AS (
    SELECT device_id, app_version, TRY_CAST(string_split(app_version, '.') AS INT[]) AS numbers,
        min(event_time) AS first_seen_at
    FROM app_events
    WHERE regexp_full_match(app_version, '(0|[1-9][0-9]{0,3})(\.(0|[1-9][0-9]{0,3})){2}')
    GROUP BY device_id, app_version
),
lowest AS (
    SELECT device_id, arg_min(app_version, numbers) AS first_version FROM seen GROUP BY device_id
)
SELECT first_version, app_version AS current_version, count(DISTINCT customer_id) AS users,
    count(DISTINCT customer_id) FILTER (install_date = '2024-12-15') AS added,
    users || ' (+' || added || ')' AS summary
FROM active LEFT JOIN lowest USING (device_id)
GROUP BY first_version, app_version
