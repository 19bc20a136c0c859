WITH events AS (SELECT * FROM app_events WHERE device_id IS NOT NULL AND app_version IS NOT NULL),
devices AS (
    SELECT device_id, min(event_time) AS first_seen_at,
        first(app_version ORDER BY event_time, app_version) AS first_version,
        max(event_time) AS last_seen_at,
        last(app_version ORDER BY event_time, app_version) AS current_version,
        count(DISTINCT app_version) AS versions
    FROM events GROUP BY device_id
)
SELECT * EXCLUDE (versions),
    (SELECT min(event_time) FROM events e
     WHERE e.device_id = d.device_id AND e.app_version = d.current_version) AS current_since,
    versions
FROM devices d
