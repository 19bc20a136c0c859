WITH live AS (
    SELECT * FROM customer_master WHERE system_status = 'Live' AND internal_test_tagging IS NULL
),
targets (kind, target) AS (VALUES ('discovery', 1048::BIGINT), ('consultation', 801::BIGINT)),
held (kind, customer_id, day) AS (
    SELECT 'discovery', customer_id, discovery_appointment_date FROM live
    WHERE discovery_meeting_status = 'Completed'
    UNION ALL
    SELECT 'consultation', customer_id, plan_appointment_date FROM live
    WHERE plan_meeting_status IN ('Completed', 'completed', 'Not Interested', 'Future Prospect')
),
days AS (
    SELECT unnest(generate_series(DATE '2024-12-16', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
        AS day
),
progress AS (
    SELECT kind, target, count(DISTINCT customer_id) FILTER (day >= '2024-12-01') AS done,
        (SELECT count(*) FROM days WHERE days.day <> '2024-12-25') AS days_left
    FROM targets LEFT JOIN held USING (kind) GROUP BY kind, target
)
SELECT *, target - done AS remaining,
    ceil((target - done) / nullif(days_left, 0))::BIGINT AS asking_rate
FROM progress
