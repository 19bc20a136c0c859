WITH facts(table_name, happened_at, arrived_at, owner) AS (
    SELECT 'app_events', event_time, received_at, device_id FROM app_events
    UNION ALL
    SELECT 'customer_data', last_updated_at, last_updated_at, customer_code FROM customer_data
    UNION ALL
    SELECT 'payment_transactions', created_at, created_at, user_code FROM payment_transactions
)
SELECT table_name, happened_at::DATE AS row_date, count(*) AS row_count,
    count(DISTINCT owner) AS owners, min(happened_at) AS first_at, max(happened_at) AS last_at,
    count(*) FILTER (arrived_at::DATE > happened_at::DATE) AS late_rows,
    least(greatest(max(arrived_at)::DATE - DATE '2024-12-12', 1), 4)::INT AS last_load
FROM facts GROUP BY 1, 2
