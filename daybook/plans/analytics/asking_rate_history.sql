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
    SELECT unnest(generate_series(DATE '2024-03-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
        AS run_date
),
working AS (
    SELECT run_date AS day FROM days WHERE strftime(run_date, '%m-%d') NOT IN (
        '03-08', '03-25', '03-29', '04-10', '04-14', '04-17', '04-21', '05-01', '06-17', '07-17',
        '08-15', '08-19', '09-07', '10-02', '10-13', '11-01', '11-02', '11-15', '12-25'
    )
),
mornings AS (SELECT run_date, unnest(['discovery', 'consultation']) AS kind FROM days),
progress AS (
    SELECT run_date, kind, target,
        (SELECT count(DISTINCT customer_id) FROM held
         WHERE held.kind = m.kind AND day >= date_trunc('month', run_date) AND day < run_date)
            AS done,
        (SELECT count(*) FROM working WHERE day BETWEEN run_date AND last_day(run_date))
            AS days_left
    FROM mornings m JOIN targets USING (kind)
)
SELECT run_date, kind, done, days_left, target - done AS remaining,
    ceil(remaining / nullif(days_left, 0))::BIGINT AS asking_rate
FROM progress
