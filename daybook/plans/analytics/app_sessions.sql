WITH marked AS (
    SELECT *,
        coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTE, true) AS begins
    FROM (SELECT DISTINCT * FROM app_events WHERE device_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
),
numbered AS (
    SELECT *,
        count(*) FILTER (begins) OVER (PARTITION BY device_id ORDER BY event_time) AS session_no
    FROM marked
)
SELECT device_id, session_no, min(event_time) AS started_at, max(event_time) AS ended_at,
    first(event_name ORDER BY event_time, event_name) AS entry_event,
    last(event_name ORDER BY event_time, event_name) AS exit_event,
    count(*) AS events, count(code) AS locker_events
FROM numbered LEFT JOIN lookups ON list_name = 'locker_event' AND code = event_name
GROUP BY device_id, session_no
