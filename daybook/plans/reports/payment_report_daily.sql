WITH paid AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS payment_date,
        CASE WHEN amount > 6000 THEN 'priority' WHEN amount < 6000 THEN 'standard'
             ELSE 'neither' END AS band
    FROM payment_transactions
    WHERE is_active AND is_success AND transaction_type = 'Credit'
      AND payment_status = 'COMPLETED' AND transaction_id IS NOT NULL AND amount > 0
),
cycles AS (
    SELECT band, current_cycle, count(*) AS n FROM paid
    WHERE payment_date = '2024-12-15' GROUP BY band, current_cycle
),
summaries AS (
    SELECT band, sum(n) || ' ( '
        || string_agg('C' || current_cycle || ' - ' || n, ' , ' ORDER BY current_cycle) || ' )'
        AS summary
    FROM cycles GROUP BY band
),
this_month AS (SELECT * FROM paid WHERE payment_date BETWEEN '2024-12-01' AND '2024-12-15')
SELECT DATE '2024-12-15' AS report_date,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM cycles) AS total,
    (SELECT summary FROM summaries WHERE band = 'standard') AS standard_summary,
    coalesce((SELECT summary FROM summaries WHERE band = 'priority'), '0') AS priority_summary,
    (SELECT count(*) || ' (' || count(*) FILTER (band = 'priority') || ' Priority)' FROM this_month)
        AS mtd_summary,
    (SELECT count(*) FROM paid WHERE band = 'priority' AND payment_date <= '2024-12-15')
        AS priority_total
