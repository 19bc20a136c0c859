WITH active AS (
    SELECT * FROM customer_master
    WHERE system_status = 'Live' AND internal_test_tagging IS NULL AND customer_id IS NOT NULL
      AND device_id IS NOT NULL
      AND device_id NOT IN (SELECT device_id FROM app_uninstalls WHERE device_id IS NOT NULL)
),
releases (app_version, release_date) AS (
    VALUES ('2.4.0', DATE '2024-04-29'), ('2.5.0', DATE '2024-10-30'), ('2.5.2', DATE '2024-12-07')
)
SELECT app_version, release_date,
    count(DISTINCT customer_id) FILTER (install_date >= release_date) AS from_installs,
    count(DISTINCT customer_id) FILTER (install_date < release_date) AS from_upgrades,
    count(DISTINCT customer_id) FILTER (install_date = '2024-12-15') AS added,
    from_installs || ' (+' || added || ')' AS summary
FROM releases LEFT JOIN active USING (app_version)
GROUP BY app_version, release_date
