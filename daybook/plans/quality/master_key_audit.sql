WITH keyed AS (
    SELECT *, unnest(['customer_id', 'device_id', 'mobile_number']) AS key_name,
        unnest([customer_id, device_id, replace(mobile_number, 'Deleted', '')]) AS key_value
    FROM customer_master
)
SELECT key_name, key_value, count(*) AS master_rows, count(DISTINCT customer_id) AS customers,
    count(internal_test_tagging) AS tagged_rows, tagged_rows NOT IN (0, master_rows) AS mixed
FROM keyed WHERE key_value IS NOT NULL GROUP BY key_name, key_value HAVING master_rows > 1
