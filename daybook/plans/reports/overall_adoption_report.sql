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
    SELECT customer_id, quarterly_meeting_status AS status FROM live
    WHERE quarterly_meeting_date = '2024-12-15'
),
booked_at_once AS (SELECT * FROM registered WHERE discovery_booking_date = '2024-12-15'),
active AS (
    SELECT * FROM customer_master
    WHERE system_status = 'Live' AND internal_test_tagging IS NULL AND customer_id IS NOT NULL
      AND device_id IS NOT NULL
      AND device_id NOT IN (SELECT device_id FROM app_uninstalls WHERE device_id IS NOT NULL)
),
newest AS (SELECT * FROM active WHERE app_version = '2.5.2'),
paid AS (
    SELECT *, (created_at + INTERVAL 330 MINUTE)::DATE AS payment_date,
        CASE WHEN amount > 6000 THEN 'priority' WHEN amount < 6000 THEN 'standard'
             ELSE 'neither' END AS band
    FROM payment_transactions
    WHERE is_active AND is_success AND transaction_type = 'Credit'
      AND payment_status = 'COMPLETED' AND transaction_id IS NOT NULL AND amount > 0
),
members AS (
    SELECT customer_id AS user_code FROM customer_master
    WHERE internal_test_tagging IS NULL AND member_id IS NOT NULL AND mobile_number IS NOT NULL
      AND member_id NOT IN (SELECT code FROM lookups WHERE list_name = 'excluded_member')
      AND mobile_number NOT IN (SELECT code FROM lookups WHERE list_name = 'test_contact')
),
advised AS (SELECT * FROM live WHERE plan_ready_date IS NOT NULL AND isfinite(assets_advised))
SELECT DATE '2024-12-15' AS report_date,
    (SELECT count(device_id) FROM installed) AS installs,
    (SELECT round(100 * count_if(platform IS NOT DISTINCT FROM 'android') / nullif(count(*), 0))
        ::BIGINT || '%' FROM installed) AS android_share,
    (SELECT round(100 * count_if(platform IS NOT DISTINCT FROM 'ios') / nullif(count(*), 0))
        ::BIGINT || '%' FROM installed) AS ios_share,
    (SELECT count(*) FROM registered) AS registrations,
    (SELECT coalesce(round(
        100 * count(device_id) / nullif((SELECT count(device_id) FROM installed), 0)
     ), 0)::BIGINT || '%' FROM live
     WHERE registration_date = '2024-12-15' AND install_date = '2024-12-15') AS same_day_rate,
    (SELECT coalesce(round(
        100 * count(*) / nullif((SELECT count(device_id) FROM installed), 0)
     ), 0)::BIGINT || '%' FROM registered) AS registration_rate,
    (SELECT count(*) FROM scored JOIN customers ON mobile = replace(mobile_number, 'Deleted', '')
     WHERE score_date = '2024-12-15') AS scores,
    (SELECT count(*) FROM customers WHERE agreement_signed_date = '2024-12-15') AS agreements,
    (SELECT count(DISTINCT customer_id) FROM newest WHERE install_date >= '2024-12-07')
        AS from_installs,
    (SELECT count(DISTINCT customer_id) FROM newest WHERE install_date < '2024-12-07')
        AS from_upgrades,
    (SELECT count(customer_user_id) FROM app_uninstalls WHERE event_date = '2024-12-15')
        AS uninstalls,
    (SELECT count(*) FROM live WHERE discovery_booking_date = '2024-12-15') AS booked,
    (SELECT count(*) FROM discoveries) AS discovery_scheduled,
    (SELECT count(*) FROM discoveries WHERE discovery_meeting_status = 'Completed')
        AS discovery_completed,
    (SELECT round(100 * (SELECT count(*) FROM booked_at_once) / nullif(count(*), 0))::BIGINT || '%'
     FROM registered) AS same_day_booking_rate,
    (SELECT round(100 * count(*) / nullif((SELECT count(*) FROM registered), 0))::BIGINT || '%'
     FROM registered ANTI JOIN booked_at_once USING (customer_id)) AS spill_over_rate,
    (SELECT round(10000 * count(*) FILTER (
        discovery_meeting_status IN ('Not Attended', 'Not attended', 'No Show')
     ) / nullif(count(*), 0)) / 100 FROM discoveries) AS no_show_pct,
    (SELECT round(10000 * count(*) FILTER (meeting_remark = 'Cancelled') / nullif(count(*), 0))
        / 100 FROM discoveries) AS cancelled_pct,
    (SELECT count(*) FROM consultations) AS plan_scheduled,
    (SELECT count(*) FROM consultations WHERE plan_meeting_status = 'Completed') AS plan_completed,
    (SELECT count(customer_id) FROM reviews) AS quarterly_scheduled,
    (SELECT count(customer_id) FROM reviews WHERE status = 'Completed') AS quarterly_completed,
    (SELECT count(*) FROM paid SEMI JOIN members USING (user_code)
     WHERE payment_date = '2024-12-15') AS payments,
    (SELECT round(sum(assets_advised)) FROM advised) AS total_assets,
    (SELECT round(avg(assets_advised)) FROM advised) AS avg_assets,
    (SELECT round(avg(income_lac)) FROM live WHERE isfinite(income_lac)) AS avg_income_lac,
    (SELECT round(avg(age)) FROM live) AS avg_age
