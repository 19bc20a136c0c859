WITH live AS (
    SELECT * FROM customer_master WHERE system_status = 'Live' AND internal_test_tagging IS NULL
),
installed AS (
    SELECT install_time::DATE AS report_date, count(device_id) AS n FROM app_installs GROUP BY ALL
),
registered AS (
    SELECT registration_date AS report_date, count(customer_id) AS customers,
        count(device_id) FILTER (install_date = registration_date) AS at_once
    FROM live WHERE registration_date IS NOT NULL GROUP BY registration_date
)
SELECT report_date, coalesce(n, 0) AS installs, coalesce(customers, 0) AS registrations,
    coalesce(at_once, 0) AS same_day,
    coalesce(round(100 * same_day / nullif(installs, 0)), 0)::BIGINT || '%' AS same_day_rate,
    coalesce(round(100 * registrations / nullif(installs, 0)), 0)::BIGINT || '%'
        AS registration_rate
FROM installed FULL JOIN registered USING (report_date)
WHERE installs + registrations + same_day > 0
