WITH active AS (
    SELECT * FROM customer_master
    WHERE system_status = 'Live' AND internal_test_tagging IS NULL AND customer_id IS NOT NULL
      AND device_id IS NOT NULL
      AND device_id NOT IN (SELECT device_id FROM app_uninstalls WHERE device_id IS NOT NULL)
),
users AS (
    SELECT DISTINCT customer_id, app_version FROM active
    WHERE app_version IN ('2.5.0', '2.5.1', '2.5.2')
),
bookings AS (
    SELECT DISTINCT customer_id, discovery_booking_date FROM customer_master
    WHERE discovery_booking_date IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM active WHERE app_version >= '2.5.0')
),
used AS (
    SELECT device_id FROM app_events
    WHERE event_name IN (SELECT code FROM lookups WHERE list_name = 'locker_event')
)
SELECT (SELECT count(*) FROM users) AS total_users, (SELECT count(*) FROM bookings) AS activated,
    round_even(
        100 * (SELECT count(*) FROM bookings) / nullif((SELECT count(*) FROM users), 0), 0
    )::BIGINT AS activation_pct,
    (SELECT count(DISTINCT customer_id)
     FROM customer_master SEMI JOIN bookings USING (customer_id) SEMI JOIN used USING (device_id))
        AS clicked,
    count(uploader_role) AS total_uploads,
    count(*) FILTER (lower(uploader_role) LIKE '%system%') AS system_uploads,
    count(*) FILTER (lower(uploader_role) LIKE '%fc%') AS adviser_uploads,
    count(*) FILTER (lower(uploader_role) LIKE '%user%') AS user_uploads,
    count(*) FILTER (lower(uploader_role) LIKE '%user%' AND is_shared) AS shared_uploads
FROM document_uploads
