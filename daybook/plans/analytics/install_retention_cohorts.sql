WITH tagged AS (
    SELECT device_id FROM customer_master
    WHERE internal_test_tagging IS NOT NULL AND device_id IS NOT NULL
),
firsts AS (
    SELECT device_id, min(install_time) AS installed_at
    FROM app_installs ANTI JOIN tagged USING (device_id)
    WHERE device_id IS NOT NULL GROUP BY device_id HAVING installed_at < '2024-12-16'
),
lives AS (
    SELECT installed_at,
        (SELECT coalesce(min(event_time), 'infinity') FROM app_uninstalls u
         WHERE u.device_id = f.device_id AND event_time >= installed_at) AS removed_at
    FROM firsts f
)
SELECT date_trunc('week', installed_at)::DATE AS week_start, count(*) AS devices,
    avg(100 * (removed_at > installed_at + INTERVAL 1 DAY)::INT)
        FILTER (installed_at + INTERVAL 1 DAY < '2024-12-16') AS kept_1d_pct,
    avg(100 * (removed_at > installed_at + INTERVAL 7 DAY)::INT)
        FILTER (installed_at + INTERVAL 7 DAY < '2024-12-16') AS kept_7d_pct,
    avg(100 * (removed_at > installed_at + INTERVAL 30 DAY)::INT)
        FILTER (installed_at + INTERVAL 30 DAY < '2024-12-16') AS kept_30d_pct
FROM lives GROUP BY week_start
