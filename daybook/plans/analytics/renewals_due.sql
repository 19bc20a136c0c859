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
),
earlier AS (SELECT * FROM paid WHERE payment_date < '2024-12-16'),
renewals AS (
    SELECT customer_id AS user_code, max(plan_sent_date) + 85 AS eligible_date
    FROM customer_master GROUP BY customer_id
)
SELECT user_code, eligible_date, max(payment_date) AS last_paid_on,
    max(current_cycle) AS last_cycle, (DATE '2024-12-16' - eligible_date)::INT AS days_overdue
FROM renewals SEMI JOIN members USING (user_code) LEFT JOIN earlier USING (user_code)
WHERE eligible_date <= '2024-12-16'
GROUP BY user_code, eligible_date HAVING count(*) FILTER (payment_date >= eligible_date) = 0
