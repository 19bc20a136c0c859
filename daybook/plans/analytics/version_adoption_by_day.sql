WITH last_events AS (
    SELECT event_time::DATE AS event_date, app_version FROM app_events
    WHERE device_id IS NOT NULL AND app_version IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device_id, event_date ORDER BY event_time DESC, app_version DESC
    ) = 1
),
counts AS (SELECT event_date, app_version, count(*) AS devices FROM last_events GROUP BY ALL)
SELECT *, (sum(devices) OVER (PARTITION BY event_date))::BIGINT AS day_devices,
    100 * devices / day_devices AS share_pct
FROM counts
