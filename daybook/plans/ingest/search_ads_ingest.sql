WITH parsed AS (
    SELECT *, file_updated::DATE AS file_date,
        CASE WHEN json_valid(body) THEN json_extract(body, CASE WHEN feed = 'ad_report'
            THEN '$.data.reportingDataResponse.row' ELSE '$.elements' END) END AS items
    FROM landed_files
),
pulls AS (SELECT * FROM parsed WHERE json_type(items) = 'ARRAY'),
last_pulls AS (
    SELECT * FROM pulls
    QUALIFY file_id = max(file_id) OVER (PARTITION BY account_id, feed, file_date)
),
records AS (
    SELECT account_id, feed, file_date, unnest(json_extract(items, '$[*]')) AS r FROM last_pulls
),
search_days AS (
    SELECT account_id, file_date, r, unnest(json_extract(r, '$.granularity[*]')) AS entry
    FROM records
    WHERE feed = 'ad_report' AND (r ->> '$.metadata.campaignStatus') IS DISTINCT FROM 'PAUSED'
),
chosen AS (
    SELECT *, if((entry ->> '$.impressions') IS NOT NULL, entry, json_extract(r, '$.total'))
        AS figures
    FROM search_days
)
SELECT account_id, coalesce(entry ->> '$.date', 'N/A') AS report_date,
    coalesce(r ->> '$.metadata.campaignId', 'N/A') AS campaign_id,
    coalesce(r ->> '$.metadata.campaignName', 'N/A') AS campaign_name,
    coalesce(TRY_CAST(figures ->> '$.impressions' AS BIGINT), 0) AS impressions,
    coalesce(TRY_CAST(figures ->> '$.taps' AS BIGINT), 0) AS clicks,
    coalesce(TRY_CAST(figures ->> '$.installs' AS BIGINT), 0) AS installs,
    coalesce(TRY_CAST(figures ->> '$.localSpend.amount' AS DOUBLE), 0) AS total_spend,
    coalesce(TRY_CAST(figures ->> '$.avgCPA.amount' AS DOUBLE), 0) AS cpa,
    coalesce(TRY_CAST(figures ->> '$.avgCPT.amount' AS DOUBLE), 0) AS cpc,
    coalesce(TRY_CAST(figures ->> '$.avgCPM.amount' AS DOUBLE), 0) AS cpm,
    coalesce(TRY_CAST(figures ->> '$.ttr' AS DOUBLE), 0) AS ctr,
    coalesce(TRY_CAST(figures ->> '$.conversionRate' AS DOUBLE), 0) AS conversion_rate,
    coalesce(TRY_CAST(figures ->> '$.newDownloads' AS BIGINT), 0) AS new_downloads,
    coalesce(TRY_CAST(figures ->> '$.redownloads' AS BIGINT), 0) AS re_downloads
FROM chosen WHERE json_type(figures) = 'OBJECT'
