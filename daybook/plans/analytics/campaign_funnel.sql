WITH live AS (
    SELECT * FROM customer_master WHERE system_status = 'Live' AND internal_test_tagging IS NULL
),
counts AS (
    SELECT media_source, campaign, count(DISTINCT device_id) AS installs
    FROM app_installs GROUP BY ALL
    UNION ALL BY NAME
    SELECT media_source, campaign, count(DISTINCT device_id) AS uninstalls
    FROM app_uninstalls GROUP BY ALL
    UNION ALL BY NAME
    SELECT media_source, campaign,
        count(DISTINCT customer_id) FILTER (registration_date IS NOT NULL) AS registrations,
        count(DISTINCT customer_id) FILTER (score_completed_at IS NOT NULL) AS scores,
        count(DISTINCT customer_id) FILTER (discovery_booking_date IS NOT NULL) AS booked,
        count(DISTINCT customer_id) FILTER (discovery_meeting_status = 'Completed') AS attended,
        count(DISTINCT customer_id) FILTER (agreement_signed_date IS NOT NULL) AS agreements
    FROM live GROUP BY ALL
)
SELECT
    CASE grouping(media_source, campaign) WHEN 0 THEN 'campaign' WHEN 1 THEN 'source'
        ELSE 'total' END AS grain,
    media_source, campaign,
    coalesce(sum(installs), 0)::BIGINT AS installs,
    coalesce(sum(registrations), 0)::BIGINT AS registrations,
    coalesce(sum(scores), 0)::BIGINT AS scores,
    coalesce(sum(booked), 0)::BIGINT AS booked,
    coalesce(sum(attended), 0)::BIGINT AS attended,
    coalesce(sum(agreements), 0)::BIGINT AS agreements,
    coalesce(sum(uninstalls), 0)::BIGINT AS uninstalls
FROM counts GROUP BY ROLLUP (media_source, campaign)
