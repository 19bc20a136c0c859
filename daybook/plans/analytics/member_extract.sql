WITH responses AS (SELECT * FROM email_log WHERE log_type = 'Response' AND email IS NOT NULL),
candidates (email, welcome_mail, logged_at) AS (
    SELECT email, CASE WHEN delivery_status = 'bounced' THEN 'bounced' ELSE 'Sent' END, created_at
    FROM responses
    WHERE subject LIKE '%Important: Welcome%' AND delivery_status IN ('sent', 'opened', 'bounced')
    UNION ALL
    SELECT caption, 'Sent', created_at FROM responses JOIN lookups ON code = email
    WHERE list_name = 'email_remap' AND caption IS NOT NULL
      AND subject = 'Important: Welcome aboard!' AND delivery_status = 'sent'
),
mails AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY email ORDER BY logged_at DESC, welcome_mail = 'Sent' DESC
    ) = 1
),
members AS (SELECT * FROM customer_profile WHERE member_id <> ''),
details AS (SELECT profile_id, unnest(verified_details, recursive := true) FROM members),
all_addresses AS (SELECT profile_id, unnest(addresses, recursive := true) FROM members),
screenings AS (SELECT profile_id, unnest(alert_counts) AS alert_count FROM members),
mailing AS (
    SELECT * REPLACE (
        CASE WHEN regexp_matches(address_proof, 'Aadhaar|AADHAAR|E-KYC') THEN 'Aadhaar'
             WHEN regexp_matches(address_proof, 'VOTER IDENTITY|Voters Identity') THEN 'Voter ID'
             ELSE address_proof END AS address_proof
    )
    FROM all_addresses
    WHERE is_active AND address_type IN ('correspondence', 'correspondence - KRA')
),
verified AS (
    SELECT * FROM (SELECT profile_id, dob FROM details WHERE is_active)
    LEFT JOIN mailing USING (profile_id)
),
residencies AS (
    SELECT profile_id, resident_status, nationality FROM details WHERE resident_status IS NOT NULL
),
agreements AS (
    SELECT customer_code AS user_code, params AS agreement_link, created_at::DATE AS signed_on
    FROM customer_data WHERE is_active AND category_id IN (57, 59)
    QUALIFY row_number() OVER (
        PARTITION BY customer_code ORDER BY created_at DESC, id DESC, last_updated_at DESC
    ) = 1
),
member_ids AS (
    SELECT customer_code AS user_code, max(created_at)::DATE AS issued_on
    FROM customer_data WHERE category_id = 64 GROUP BY customer_code
),
bookings AS (
    SELECT meeting_scheduled_by AS user_code, created_at::DATE AS booking_date,
        start_time::DATE AS meeting_date
    FROM calendar_bookings
    WHERE NOT is_cancelled AND NOT is_rescheduled
      AND meeting_name IN (SELECT code FROM lookups WHERE list_name = 'plan_meeting')
    QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY created_at DESC, booking_id DESC) = 1
),
staff AS (SELECT code AS mobile_number, caption FROM lookups WHERE list_name = 'test_contact'),
invoices AS (
    SELECT user_code, invoice_doc_link FROM payment_transactions
    WHERE is_active AND invoice_doc_link IS NOT NULL
)
SELECT DISTINCT user_code, member_id, coalesce(issued_on, signed_on) AS member_since, pan_name,
    coalesce(caption, 'Member') || if(contains(mobile_number, 'D'), ' Deleted', ' Active')
        AS status,
    mobile_number, email, dob, pan_no, agreement_link, address_line_1, address_line_2,
    address_line_3, address_proof, address_proof_ref,
    if(address_proof IN ('Aadhaar', 'Voter ID'), NULL, address_proof_date) AS address_proof_date,
    city, pincode, state_name, resident_status, nationality, booking_date, meeting_date,
    alert_count, coalesce(welcome_mail, 'Not Sent') AS welcome_mail, invoice_doc_link
FROM members
LEFT JOIN verified USING (profile_id)
LEFT JOIN residencies USING (profile_id)
LEFT JOIN screenings USING (profile_id)
LEFT JOIN agreements USING (user_code)
LEFT JOIN member_ids USING (user_code)
LEFT JOIN bookings USING (user_code)
LEFT JOIN invoices USING (user_code)
LEFT JOIN staff USING (mobile_number)
LEFT JOIN mails USING (email)
