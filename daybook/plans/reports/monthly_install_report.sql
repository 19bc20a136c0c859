WITH tagged AS (
    SELECT device_id FROM customer_master
    WHERE internal_test_tagging IS NOT NULL AND device_id IS NOT NULL
)
SELECT DATE '2024-11-30' AS report_date,
    count(DISTINCT device_id) FILTER (install_date = '2024-11-30') AS installs,
    (SELECT count(DISTINCT customer_id) FROM customer_master
     WHERE internal_test_tagging IS NULL AND registration_date = '2024-11-30') AS registrations,
    DATE '2024-10-01' AS month_start,
    count(DISTINCT device_id) FILTER (install_date BETWEEN '2024-10-01' AND '2024-10-31')
        AS month_installs
FROM app_installs ANTI JOIN tagged USING (device_id)
