WITH paid AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS payment_date,
        CASE WHEN amount > 6000 THEN 'priority' WHEN amount < 6000 THEN 'standard'
             ELSE 'neither' END AS band
    FROM payment_transactions
    WHERE is_active AND is_success AND transaction_type = 'Credit'
      AND payment_status = 'COMPLETED' AND transaction_id IS NOT NULL AND amount > 0
),
cycles AS (
    SELECT payment_date, band, current_cycle, count(*) AS n, sum(amount) AS amount
    FROM paid GROUP BY ALL
),
bands AS (
    SELECT payment_date, band, sum(n)::BIGINT AS payments, sum(amount)::DECIMAL(22, 2) AS revenue,
        string_agg('C' || current_cycle || ' - ' || n, ' , ' ORDER BY current_cycle) AS entries
    FROM cycles GROUP BY payment_date, band
)
SELECT payment_date, band, payments, revenue,
    (SELECT count(*) FROM paid p WHERE p.payment_date = b.payment_date) AS day_total,
    coalesce(payments || ' ( ' || entries || ' )', '0') AS summary,
    (SELECT count(*) FROM paid p WHERE p.band = b.band
       AND p.payment_date BETWEEN date_trunc('month', b.payment_date) AND b.payment_date)
        AS month_to_date,
    (SELECT count(*) FROM paid p WHERE p.band = b.band AND p.payment_date <= b.payment_date)
        AS to_date
FROM bands b
