WITH parsed AS (
    SELECT *, file_updated::DATE AS file_date,
        CASE WHEN json_valid(body) THEN json_extract(body, CASE WHEN feed = 'ad_report'
            THEN '$.data.reportingDataResponse.row' ELSE '$.elements' END) END AS items
    FROM landed_files
),
pulls AS (SELECT * FROM parsed WHERE json_type(items) = 'ARRAY'),
records AS (
    SELECT file_id, account_id, file_updated, unnest(json_extract(items, '$[*]')) AS r
    FROM pulls WHERE feed = 'followers'
),
ended AS (
    SELECT *, epoch_ms(TRY_CAST(r ->> '$.timeRange.end' AS BIGINT)) AS ends_at
    FROM records WHERE ends_at >= file_updated - INTERVAL 400 DAY
),
candidates AS (
    SELECT DISTINCT file_id, account_id, ends_at::DATE AS created_at,
        coalesce(TRY_CAST(r ->> '$.followerGains.organicFollowerGain' AS BIGINT), 0)
            AS organic_followers,
        coalesce(TRY_CAST(r ->> '$.followerGains.paidFollowerGain' AS BIGINT), 0)
            AS sponsored_followers,
        0::BIGINT AS auto_invited_followers,
        organic_followers + sponsored_followers AS total_followers
    FROM ended
)
SELECT * EXCLUDE (file_id) FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM candidates e
    WHERE e.account_id = c.account_id AND e.file_id < c.file_id AND e.created_at >= c.created_at
)
