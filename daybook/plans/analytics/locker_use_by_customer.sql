WITH live AS (
    SELECT * FROM customer_master WHERE system_status = 'Live' AND internal_test_tagging IS NULL
),
devices AS (SELECT DISTINCT customer_id, device_id FROM live WHERE customer_id IS NOT NULL),
listed_events AS (
    SELECT DISTINCT * FROM app_events
    WHERE event_name IN (SELECT code FROM lookups WHERE list_name = 'locker_event')
),
used AS (
    SELECT customer_id, count(event_name) AS locker_events, count(DISTINCT event_name) AS features,
        min(event_time) AS first_used_at
    FROM devices LEFT JOIN listed_events USING (device_id) GROUP BY customer_id
)
SELECT customer_id, locker_events, features, first_used_at, count(uploader_role) AS uploads,
    count(*) FILTER (lower(uploader_role) LIKE '%system%') AS system_uploads,
    count(*) FILTER (lower(uploader_role) LIKE '%fc%') AS adviser_uploads,
    count(*) FILTER (lower(uploader_role) LIKE '%user%') AS user_uploads,
    count(*) FILTER (lower(uploader_role) LIKE '%user%' AND is_shared) AS shared_uploads
FROM used LEFT JOIN document_uploads ON user_code = customer_id GROUP BY ALL
