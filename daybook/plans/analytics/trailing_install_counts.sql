WITH tagged AS (
    SELECT device_id FROM customer_master
    WHERE internal_test_tagging IS NOT NULL AND device_id IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(DATE '2024-03-02', DATE '2024-12-16', INTERVAL 1 DAY))::DATE
        AS run_date
),
installed AS (SELECT device_id, install_date FROM app_installs ANTI JOIN tagged USING (device_id))
SELECT run_date,
    count(DISTINCT device_id) FILTER (install_date = run_date - 1) AS yesterday,
    count(DISTINCT device_id) FILTER (install_date >= run_date - 3) AS three_days,
    count(DISTINCT device_id) FILTER (install_date >= date_trunc('month', run_date))
        AS month_to_date,
    count(DISTINCT device_id) FILTER (
        date_trunc('month', install_date) = date_trunc('month', run_date) - INTERVAL 2 MONTH
    ) AS month_two_back
FROM days LEFT JOIN installed ON install_date < run_date
GROUP BY run_date
