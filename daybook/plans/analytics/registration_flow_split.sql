WITH customers AS (
    SELECT * FROM customer_master WHERE internal_test_tagging IS NULL AND customer_id IS NOT NULL
),
device_flows AS (SELECT device_id, max(flow) AS flow FROM app_events GROUP BY device_id),
marks AS (
    SELECT customer_id, flow FROM customers JOIN device_flows USING (device_id)
    UNION
    SELECT customer_code, 'B' FROM customer_data WHERE category_id = 134 AND params = '3'
)
SELECT registration_date, count(DISTINCT customer_id) AS registrations,
    count(DISTINCT customer_id) FILTER (flow IS DISTINCT FROM 'B') AS flow_a,
    count(DISTINCT customer_id) FILTER (flow = 'B') AS flow_b
FROM customers LEFT JOIN marks USING (customer_id)
WHERE registration_date IS NOT NULL GROUP BY registration_date
