WITH live AS (
    SELECT * FROM customer_master WHERE system_status = 'Live' AND internal_test_tagging IS NULL
),
customers AS (
    SELECT *, bool_or(discovery_booking_date = registration_date)
        OVER (PARTITION BY customer_id, registration_date) AS has_same_day_row
    FROM live WHERE customer_id IS NOT NULL
),
registered AS (
    SELECT registration_date AS report_date, count(*) AS n,
        count(*) FILTER (discovery_booking_date = registration_date) AS same_day,
        count(*) FILTER (has_same_day_row IS NOT TRUE) AS spill_over
    FROM customers WHERE registration_date IS NOT NULL GROUP BY registration_date
),
appointed AS (
    SELECT discovery_appointment_date AS report_date, count(*) AS n,
        count(*) FILTER (discovery_meeting_status IN ('Not Attended', 'Not attended', 'No Show'))
            AS no_shows,
        count(*) FILTER (meeting_remark = 'Cancelled') AS cancelled
    FROM customers WHERE discovery_appointment_date IS NOT NULL GROUP BY discovery_appointment_date
)
SELECT report_date, coalesce(r.n, 0) AS registrations,
    (200 * same_day + r.n) // (2 * r.n) || '%' AS same_day_rate,
    (200 * spill_over + r.n) // (2 * r.n) || '%' AS spill_over_rate,
    coalesce(a.n, 0) AS appointments,
    ((20000 * no_shows + a.n) // (2 * a.n)) / 100 AS no_show_pct,
    ((20000 * cancelled + a.n) // (2 * a.n)) / 100 AS cancelled_pct
FROM registered r FULL JOIN appointed a USING (report_date)
