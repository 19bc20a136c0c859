WITH live AS (
    SELECT * FROM customer_master WHERE system_status = 'Live' AND internal_test_tagging IS NULL
),
customers AS (SELECT * FROM live WHERE customer_id IS NOT NULL),
meetings (kind, report_date, status) AS (
    SELECT 'booking', discovery_booking_date, NULL FROM live
    UNION ALL
    SELECT 'discovery', discovery_appointment_date, discovery_meeting_status FROM customers
    UNION ALL
    SELECT 'plan', plan_appointment_date, plan_meeting_status FROM customers
    UNION ALL
    SELECT 'quarterly', quarterly_meeting_date, quarterly_meeting_status FROM customers
)
SELECT report_date, count(*) FILTER (kind = 'booking') AS booked,
    count(*) FILTER (kind = 'discovery') AS discovery_scheduled,
    count(*) FILTER (kind = 'discovery' AND status = 'Completed') AS discovery_completed,
    count(*) FILTER (kind = 'plan') AS plan_scheduled,
    count(*) FILTER (kind = 'plan' AND status = 'Completed') AS plan_completed,
    count(*) FILTER (kind = 'quarterly') AS quarterly_scheduled,
    count(*) FILTER (kind = 'quarterly' AND status = 'Completed') AS quarterly_completed
FROM meetings WHERE report_date IS NOT NULL GROUP BY report_date
