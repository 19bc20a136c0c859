WITH arrivals AS (
    SELECT install_date, min(received_at) AS arrived_at, install_date + INTERVAL 28 HOUR AS ran_at
    FROM app_installs WHERE device_id IS NOT NULL GROUP BY install_date, device_id
)
SELECT install_date, count(*) AS final_installs, count(*) FILTER (arrived_at < ran_at) AS reported,
    final_installs - reported AS missed,
    count(*) FILTER (arrived_at >= ran_at + INTERVAL 48 HOUR) AS still_missing,
    100 * missed / final_installs AS missed_pct
FROM arrivals GROUP BY install_date
