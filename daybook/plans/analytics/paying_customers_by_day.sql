WITH paid AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS payment_date,
        CASE WHEN amount > 6000 THEN 'priority' WHEN amount < 6000 THEN 'standard'
             ELSE 'neither' END AS band
    FROM payment_transactions
    WHERE is_active AND is_success AND transaction_type = 'Credit'
      AND payment_status = 'COMPLETED' AND transaction_id IS NOT NULL AND amount > 0
),
members AS (
    SELECT customer_id AS user_code FROM customer_master
    WHERE internal_test_tagging IS NULL AND member_id IS NOT NULL AND mobile_number IS NOT NULL
      AND member_id NOT IN (SELECT code FROM lookups WHERE list_name = 'excluded_member')
      AND mobile_number NOT IN (SELECT code FROM lookups WHERE list_name = 'test_contact')
)
SELECT payment_date, count(*) AS payments, count(DISTINCT user_code) AS customers,
    sum(amount)::DECIMAL(22, 2) AS revenue
FROM paid SEMI JOIN members USING (user_code) GROUP BY payment_date
