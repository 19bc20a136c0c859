SELECT * FROM customer_data
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated_at DESC) = 1
