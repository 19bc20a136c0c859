SELECT DATE '2024-12-15' AS report_date,
    count(DISTINCT customer_id) FILTER (plan_sent_date = '2024-12-15') AS plans_sent,
    count(DISTINCT customer_id) FILTER (plan_sent_date BETWEEN '2024-12-01' AND '2024-12-15')
        AS plans_sent_mtd
FROM customer_master WHERE internal_test_tagging IS NULL
