WITH days AS (
    SELECT unnest(generate_series(DATE '2024-03-01', DATE '2024-12-15', INTERVAL 1 DAY))::DATE
        AS report_date
),
metrics (line_no, caption) AS (
    VALUES (3, 'Installs'), (4, 'Uninstalls'), (5, 'Plans sent'), (6, 'Quarterly meetings')
),
counts (line_no, report_date, n) AS (
    SELECT 3, install_date, count(DISTINCT device_id) FROM app_installs GROUP BY install_date
    UNION ALL
    SELECT 4, event_date, count(DISTINCT device_id) FROM app_uninstalls GROUP BY event_date
    UNION ALL
    SELECT 5, plan_sent_date, count(DISTINCT customer_id) FILTER (internal_test_tagging IS NULL)
    FROM customer_master GROUP BY plan_sent_date
    UNION ALL
    SELECT 6, quarterly_meeting_date,
        count(DISTINCT customer_id) FILTER (internal_test_tagging IS NULL)
    FROM customer_master GROUP BY quarterly_meeting_date
)
SELECT report_date, 1 AS line_no, report_date::VARCHAR AS line, false AS warning FROM days
UNION ALL
SELECT report_date, 2, repeat('-', 30), false FROM days
UNION ALL
SELECT report_date, line_no, caption || ' = ' || coalesce(n::VARCHAR, 'NA'), n IS NULL
FROM (SELECT report_date, unnest([3, 4, 5, 6]) AS line_no FROM days)
JOIN metrics USING (line_no) LEFT JOIN counts USING (line_no, report_date)
