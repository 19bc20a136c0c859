WITH responses AS (SELECT * FROM email_log WHERE log_type = 'Response' AND email IS NOT NULL),
candidates (email, welcome_mail, logged_at) AS (
    SELECT email, CASE WHEN delivery_status = 'bounced' THEN 'bounced' ELSE 'Sent' END, created_at
    FROM responses
    WHERE subject LIKE '%Important: Welcome%' AND delivery_status IN ('sent', 'opened', 'bounced')
    UNION ALL
    SELECT caption, 'Sent', created_at FROM responses JOIN lookups ON code = email
    WHERE list_name = 'email_remap' AND caption IS NOT NULL
      AND subject = 'Important: Welcome aboard!' AND delivery_status = 'sent'
)
SELECT * FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY email ORDER BY logged_at DESC, welcome_mail = 'Sent' DESC
) = 1
