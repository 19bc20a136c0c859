WITH RECURSIVE customers AS (
    SELECT customer_id, bool_or(internal_test_tagging IS NOT NULL) AS tagged
    FROM customer_master WHERE customer_id IS NOT NULL GROUP BY customer_id
),
holders (customer_id, kind, held) AS (
    SELECT customer_id, 'device', nullif(device_id, '0000000000-000000000') FROM customer_master
    UNION
    SELECT customer_id, 'mobile', replace(mobile_number, 'Deleted', '') FROM customer_master
),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM holders a JOIN holders b USING (kind, held)
    WHERE held <> '' AND a.customer_id <> b.customer_id
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other
),
grouped AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, tagged,
    bool_or(tagged) OVER (PARTITION BY group_id) AS group_tagged
FROM customers JOIN grouped USING (customer_id)
