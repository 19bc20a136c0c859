WITH paid AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS payment_date,
        CASE WHEN amount > 6000 THEN 'priority' WHEN amount < 6000 THEN 'standard'
             ELSE 'neither' END AS band
    FROM payment_transactions
    WHERE is_active AND is_success AND transaction_type = 'Credit'
      AND payment_status = 'COMPLETED' AND transaction_id IS NOT NULL AND amount > 0
),
counted AS (
    SELECT * FROM paid QUALIFY payment_id = min(payment_id) OVER (PARTITION BY transaction_id)
)
SELECT payment_date, band, current_cycle, count(*) AS payments,
    sum(amount)::DECIMAL(22, 2) AS revenue
FROM counted GROUP BY ALL
