WITH exports AS (
    SELECT * FROM landed_files
    WHERE feed = 'score_master' AND regexp_split_to_array(body, '\r?\n')[1]
        = 'Mobile No.,Score: Completed-At,"Risk/Return, Band"'
),
lines AS (
    SELECT * EXCLUDE (body), unnest(regexp_split_to_array(body, '\r?\n')[2:]) AS line
    FROM exports
),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: nullif(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
    ) AS cells
    FROM lines WHERE line <> ''
),
profiles (table_name, row_count, names, counts) AS (
    SELECT 'calendar_bookings', count(*), [
        'booking_id', 'meeting_scheduled_by', 'meeting_name', 'created_at', 'start_time',
        'is_cancelled', 'is_rescheduled'
    ], [
        count(booking_id), count(meeting_scheduled_by), count(meeting_name), count(created_at),
        count(start_time), count(is_cancelled), count(is_rescheduled)
    ] FROM calendar_bookings
    UNION ALL
    SELECT 'payment_transactions', count(*), [
        'payment_id', 'user_code', 'transaction_id', 'merchant_transaction_id', 'amount',
        'gateway', 'transaction_type', 'payment_status', 'narration', 'invoice_doc_link',
        'current_cycle', 'is_active', 'is_success', 'created_at'
    ], [
        count(payment_id), count(user_code), count(transaction_id),
        count(merchant_transaction_id), count(amount), count(gateway), count(transaction_type),
        count(payment_status), count(narration), count(invoice_doc_link), count(current_cycle),
        count(is_active), count(is_success), count(created_at)
    ] FROM payment_transactions
    UNION ALL
    SELECT 'document_uploads', count(*), [
        'upload_id', 'user_code', 'uploader_role', 'is_shared', 'doc_type', 'file_name',
        'file_kb', 'created_at'
    ], [
        count(upload_id), count(user_code), count(uploader_role), count(is_shared),
        count(doc_type), count(file_name), count(file_kb), count(created_at)
    ] FROM document_uploads
    UNION ALL
    SELECT 'email_log', count(*), [
        'email', 'subject', 'log_type', 'delivery_status', 'created_at'
    ], [
        count(email), count(subject), count(log_type), count(delivery_status), count(created_at)
    ] FROM email_log
    UNION ALL
    SELECT 'score_master', count(*), [
        'MobileNo', 'ScoreCompletedAt', 'RiskReturnBand'
    ], [
        count(cells[1]), count(cells[2]), count(cells[3])
    ] FROM records HAVING EXISTS (SELECT 1 FROM exports)
),
audit AS (
    SELECT table_name, generate_subscripts(names, 1)::INT AS ordinal, unnest(names) AS column_name,
        row_count, unnest(counts) AS filled
    FROM profiles
),
expected (table_name) AS (
    VALUES ('calendar_bookings'), ('user_roles'), ('payment_transactions'), ('document_uploads'),
        ('email_log'), ('score_master')
)
SELECT table_name, coalesce(ordinal, 0) AS ordinal, column_name, row_count, filled,
    column_name IS NOT NULL AS loaded
FROM expected LEFT JOIN audit USING (table_name)
