WITH current_versions AS (
    SELECT * FROM customer_data
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_at DESC) = 1
)
SELECT customer_code, category_id, id, created_at, request, params,
    count(*) OVER category AS entries, min(created_at) OVER category AS first_created_at
FROM current_versions
WHERE is_active AND customer_code IS NOT NULL AND category_id IS NOT NULL
WINDOW category AS (PARTITION BY customer_code, category_id)
QUALIFY row_number() OVER (category ORDER BY created_at DESC, id DESC) = 1
