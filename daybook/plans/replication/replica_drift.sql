WITH source AS (
    SELECT * FROM customer_data
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_at DESC) = 1
),
replica AS (
    SELECT * FROM customer_data WHERE last_updated_at < '2024-12-14'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_at DESC) = 1
),
compared AS (
    SELECT id, r.last_updated_at AS copy_updated_at, s.last_updated_at AS source_updated_at,
        concat_ws(
            ',',
            if(r.customer_code IS DISTINCT FROM s.customer_code, 'customer_code', NULL),
            if(r.category_id IS DISTINCT FROM s.category_id, 'category_id', NULL),
            if(r.request IS DISTINCT FROM s.request, 'request', NULL),
            if(r.response IS DISTINCT FROM s.response, 'response', NULL),
            if(r.params IS DISTINCT FROM s.params, 'params', NULL),
            if(r.is_active IS DISTINCT FROM s.is_active, 'is_active', NULL),
            if(r.created_at IS DISTINCT FROM s.created_at, 'created_at', NULL)
        ) AS differing
    FROM source s LEFT JOIN replica r USING (id)
)
SELECT id,
    CASE WHEN copy_updated_at IS NULL THEN 'missing' WHEN differing <> '' THEN 'changed'
         ELSE 'touched' END AS drift,
    CASE WHEN drift = 'changed' THEN differing END AS changed_columns,
    copy_updated_at, source_updated_at
FROM compared WHERE copy_updated_at IS DISTINCT FROM source_updated_at
