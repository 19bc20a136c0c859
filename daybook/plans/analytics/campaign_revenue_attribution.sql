WITH settled AS (
    SELECT * FROM payment_transactions
    WHERE is_active AND is_success AND payment_status = 'COMPLETED' AND transaction_id IS NOT NULL
      AND amount > 0 AND transaction_type IN ('Credit', 'Debit')
    QUALIFY transaction_type = 'Debit'
        OR payment_id = min(payment_id) OVER (PARTITION BY transaction_id, transaction_type)
),
kept AS (
    SELECT *, min(created_at) OVER (PARTITION BY user_code) AS first_at FROM settled
    WHERE NOT EXISTS (
        SELECT 1 FROM customer_master
        WHERE customer_id = user_code AND internal_test_tagging IS NOT NULL
    )
),
credited AS (
    SELECT k.*, i.install_time, i.media_source, i.campaign
    FROM kept k
    LEFT JOIN customer_master m
        ON m.customer_id = k.user_code AND m.device_id <> '0000000000-000000000'
    LEFT JOIN app_installs i ON i.device_id = m.device_id AND i.install_time <= k.first_at
    QUALIFY row_number() OVER (
        PARTITION BY k.payment_id
        ORDER BY i.install_time DESC NULLS LAST, i.media_source NULLS LAST, i.campaign NULLS LAST
    ) = 1
)
SELECT install_time IS NOT NULL AS attributed, media_source, campaign,
    date_trunc('month', install_time)::DATE AS install_month,
    count(DISTINCT user_code) AS customers,
    sum(if(transaction_type = 'Credit', amount, 0))::DECIMAL(22, 2) AS paid,
    sum(if(transaction_type = 'Debit', amount, 0))::DECIMAL(22, 2) AS refunded,
    sum(if(transaction_type = 'Credit', amount, -amount))::DECIMAL(22, 2) AS net
FROM credited GROUP BY 1, 2, 3, 4
