WITH days AS (
    SELECT unnest(generate_series(DATE '2024-12-10', DATE '2024-12-15', INTERVAL 1 DAY))::DATE
        AS batch_date
),
states AS (
    SELECT batch_date, id, is_active, last_updated_at::DATE = batch_date AS in_batch
    FROM days JOIN customer_data ON last_updated_at::DATE <= batch_date
    QUALIFY row_number() OVER (PARTITION BY batch_date, id ORDER BY last_updated_at DESC) = 1
)
SELECT d.batch_date, count(*) FILTER (today.in_batch AND earlier.id IS NULL) AS inserted,
    count(earlier.id) FILTER (today.in_batch) AS updated,
    count(*) FILTER (earlier.is_active AND today.is_active IS NOT TRUE) AS deactivated,
    count(today.id) AS target_rows, count(*) FILTER (today.is_active) AS active_rows
FROM days d
LEFT JOIN states today ON today.batch_date = d.batch_date
LEFT JOIN states earlier ON earlier.batch_date = d.batch_date - 1 AND earlier.id = today.id
WHERE d.batch_date >= '2024-12-11' GROUP BY d.batch_date
