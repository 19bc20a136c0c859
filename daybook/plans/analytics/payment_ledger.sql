WITH settled AS (
    SELECT *,
        CASE
            WHEN gateway LIKE '%Wallet%' AND transaction_type = 'Credit'
                THEN merchant_transaction_id
            WHEN gateway LIKE '%Wallet%' AND merchant_transaction_id LIKE '%REF%'
                THEN CASE WHEN merchant_transaction_id LIKE '%-%'
                    THEN substr(merchant_transaction_id, instr(merchant_transaction_id, '-') + 1)
                END
            ELSE transaction_id
        END AS ledger_key
    FROM payment_transactions
    WHERE is_active AND is_success AND transaction_type IN ('Credit', 'Debit')
      AND payment_status = 'COMPLETED' AND transaction_id IS NOT NULL AND amount > 0
)
SELECT payment_id, (created_at + INTERVAL 330 MINUTE)::DATE AS payment_date, ledger_key, user_code,
    amount, CASE WHEN transaction_type = 'Debit' THEN 'Yes' END AS is_refund,
    (SELECT max(plan_sent_date) + 85 FROM customer_master WHERE customer_id = user_code)
        AS eligible_date
FROM settled
