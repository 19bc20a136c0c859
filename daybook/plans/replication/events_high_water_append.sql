WITH events AS (
    SELECT *, CASE WHEN received_at < '2024-12-14' THEN 1 WHEN received_at < '2024-12-15' THEN 2
        WHEN received_at < '2024-12-16' THEN 3 ELSE 4 END AS batch
    FROM app_events
),
marks AS (
    SELECT batch, (SELECT max(event_time) FROM events e WHERE e.batch < b.batch) AS mark,
        (SELECT max(event_time) FROM events e WHERE e.batch <= b.batch) AS high_water
    FROM (VALUES (1), (2), (3), (4)) b (batch)
),
target AS (
    SELECT DISTINCT events.* FROM events JOIN marks USING (batch)
    WHERE mark IS NULL OR event_time > mark
)
SELECT batch, (SELECT count(*) FROM events e WHERE e.batch = m.batch) AS received,
    (SELECT count(*) FROM events e WHERE e.batch = m.batch AND event_time <= mark) AS too_old,
    (SELECT count(*) FROM target t WHERE t.batch = m.batch) AS appended,
    (SELECT count(*) FROM target t WHERE t.batch <= m.batch) AS target_rows,
    high_water
FROM marks m
