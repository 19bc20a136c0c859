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
SELECT ledger_key, count(*) FILTER (transaction_type = 'Credit') AS credits,
    count(*) FILTER (transaction_type = 'Debit') AS debits,
    coalesce(sum(amount) FILTER (transaction_type = 'Credit'), 0)::DECIMAL(22, 2) AS paid,
    (sum(amount) FILTER (transaction_type = 'Debit'))::DECIMAL(22, 2) AS refunded,
    (paid - refunded)::DECIMAL(22, 2) AS net,
    CASE WHEN credits = 0 THEN 'orphan' WHEN net > 0 THEN 'partial' WHEN net = 0 THEN 'full'
         ELSE 'excess' END AS outcome
FROM settled WHERE ledger_key IS NOT NULL GROUP BY ledger_key HAVING debits > 0
