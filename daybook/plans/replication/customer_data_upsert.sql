WITH entries AS (
    SELECT * FROM customer_data WHERE last_updated_at < '2024-12-16'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_at DESC) = 1
)
SELECT id::VARCHAR AS id, customer_code, category_id::VARCHAR AS category_id, request, response,
    params, CASE WHEN is_active THEN 'True' WHEN NOT is_active THEN 'False' END AS is_active,
    strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') AS created_at,
    strftime(last_updated_at, '%Y-%m-%d %H:%M:%S.%f') AS last_updated_at
FROM entries
