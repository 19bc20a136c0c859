WITH live AS (
    SELECT * FROM customer_master WHERE system_status = 'Live' AND internal_test_tagging IS NULL
),
customers AS (SELECT * FROM live WHERE customer_id IS NOT NULL),
lines AS (
    SELECT * EXCLUDE (body), unnest(regexp_split_to_array(body, '\r?\n')[1:]) AS line
    FROM landed_files WHERE feed = 'score_master'
),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: nullif(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
    ) AS cells
    FROM lines WHERE line <> ''
),
scored AS (
    SELECT row_number() OVER () AS line_id, cells[1] AS mobile,
        try_strptime(cells[2], '%Y-%m-%d %H:%M:%S')::DATE AS score_date
    FROM records
    WHERE regexp_full_match(cells[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND score_date IS NOT NULL
),
installed AS (SELECT * FROM app_installs WHERE install_time::DATE = '2024-12-15'),
registered AS (SELECT * FROM customers WHERE registration_date = '2024-12-15'),
discoveries AS (SELECT * FROM customers WHERE discovery_appointment_date = '2024-12-15'),
consultations AS (SELECT * FROM customers WHERE plan_appointment_date = '2024-12-15'),
reviews AS (
    SELECT customer_id, latest_quarterly_status AS status FROM live
    WHERE latest_quarterly_date = '2024-12-15'
)
SELECT
    (SELECT count(device_id) FROM installed) AS installs,
    (SELECT round(100 * count_if(platform IS NOT DISTINCT FROM 'android') / nullif(count(*), 0))
        ::BIGINT || '%' FROM installed) AS android_share,
    (SELECT round(100 * count_if(platform IS NOT DISTINCT FROM 'ios') / nullif(count(*), 0))
        ::BIGINT || '%' FROM installed) AS ios_share,
    (SELECT count(*) FROM registered) AS registrations,
    (SELECT count(*) FROM scored JOIN customers ON mobile = replace(mobile_number, 'Deleted', '')
     WHERE score_date = '2024-12-15') AS scores,
    (SELECT count(*) FROM live WHERE discovery_booking_date = '2024-12-15') AS booked,
    (SELECT count(*) FROM discoveries) AS discovery_scheduled,
    (SELECT count(*) FROM discoveries WHERE discovery_meeting_status = 'Completed')
        AS discovery_completed,
    (SELECT count(*) FROM customers WHERE agreement_signed_date = '2024-12-15') AS agreements,
    (SELECT count(*) FROM consultations) AS plan_scheduled,
    (SELECT count(*) FROM consultations WHERE plan_meeting_status = 'Completed') AS plan_completed,
    (SELECT count(customer_id) FROM reviews) AS quarterly_scheduled,
    (SELECT count(customer_id) FROM reviews WHERE status = 'Completed') AS quarterly_completed,
    (SELECT count(*) FROM (SELECT DISTINCT status FROM reviews)) AS quarterly_statuses,
    (SELECT count(customer_user_id) FROM app_uninstalls WHERE event_date = '2024-12-15')
        AS uninstalls
