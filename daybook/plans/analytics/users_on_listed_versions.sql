WITH active AS (
    SELECT * FROM customer_master
    WHERE system_status = 'Live' AND internal_test_tagging IS NULL AND customer_id IS NOT NULL
      AND device_id IS NOT NULL
      AND device_id NOT IN (SELECT device_id FROM app_uninstalls WHERE device_id IS NOT NULL)
)
SELECT count(DISTINCT customer_id) AS users,
    count(DISTINCT customer_id) FILTER (platform = 'ios') AS ios,
    count(DISTINCT customer_id) FILTER (platform = 'android') AS android
FROM active WHERE app_version IN ('2.4.1', '2.5.0')
