WITH tagged AS (
    SELECT device_id FROM customer_master
    WHERE internal_test_tagging IS NOT NULL AND device_id IS NOT NULL
)
SELECT install_date, platform, count(DISTINCT device_id) AS installs,
    count(DISTINCT device_id) FILTER (media_source IN ('Website-to-App', 'Website', 'Landing_Page'))
        AS website_installs
FROM app_installs ANTI JOIN tagged USING (device_id)
WHERE device_id IS NOT NULL GROUP BY install_date, platform
