SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS slot_start, event_name,
    count(*) FILTER (received_at <= event_time + INTERVAL 48 HOUR) AS events,
    count(*) FILTER (received_at > event_time + INTERVAL 48 HOUR) AS late_events
FROM (SELECT DISTINCT * FROM app_events) GROUP BY ALL
