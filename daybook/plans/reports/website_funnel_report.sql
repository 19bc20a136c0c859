WITH live AS (
    SELECT * FROM customer_master WHERE system_status = 'Live' AND internal_test_tagging IS NULL
),
steps (stage, id, day, media_source, campaign) AS (
    SELECT 'install', device_id, install_date, media_source, campaign FROM app_installs
    UNION ALL
    SELECT 'uninstall', device_id, event_time::DATE, media_source, campaign FROM app_uninstalls
    UNION ALL
    SELECT 'registration', customer_id, registration_date, media_source, campaign FROM live
    UNION ALL
    SELECT 'score', customer_id, score_completed_at::DATE, media_source, campaign FROM live
    UNION ALL
    SELECT 'booking', customer_id, discovery_booking_date, media_source, campaign FROM live
    UNION ALL
    SELECT 'meeting', customer_id, discovery_appointment_date, media_source, campaign FROM live
    WHERE discovery_meeting_status = 'Completed'
),
web AS (
    SELECT * FROM steps
    WHERE day = '2024-12-15' AND media_source IN ('Website-to-App', 'Website', 'Landing_Page')
)
SELECT DATE '2024-12-15' AS report_date,
    (SELECT count(DISTINCT id) FROM web WHERE stage = 'install') AS website_installs,
    count(DISTINCT id) FILTER (stage = 'install') AS installs,
    count(DISTINCT id) FILTER (stage = 'registration') AS registrations,
    count(DISTINCT id) FILTER (stage = 'score') AS scores,
    count(DISTINCT id) FILTER (stage = 'booking') AS booked,
    count(DISTINCT id) FILTER (stage = 'meeting') AS attended,
    count(DISTINCT id) FILTER (stage = 'uninstall') AS uninstalls
FROM web WHERE campaign IN ('home_button', 'home_banner')
