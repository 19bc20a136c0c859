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
names AS (
    SELECT account_id, r ->> '$.id' AS campaign_id,
        last(r ->> '$.name' ORDER BY file_date, r ->> '$.name') AS campaign
    FROM records WHERE feed = 'ad_campaigns' AND (r ->> '$.name') IS NOT NULL
    GROUP BY 1, 2
),
social AS (
    SELECT account_id, file_date, r AS figures,
        nullif(regexp_extract(r ->> '$.pivotValues[0]', '[0-9]+'), '') AS campaign_id,
        try(make_date(
            (r ->> '$.dateRange.start.year')::INT, (r ->> '$.dateRange.start.month')::INT,
            (r ->> '$.dateRange.start.day')::INT
        )) AS report_date
    FROM records WHERE feed = 'ad_analytics'
),
search_days AS (
    SELECT account_id, file_date, r, unnest(json_extract(r, '$.granularity[*]')) AS entry
    FROM records
    WHERE feed = 'ad_report' AND (r ->> '$.metadata.campaignStatus') IS DISTINCT FROM 'PAUSED'
),
reported AS (
    SELECT 'search' AS network, account_id, file_date,
        r ->> '$.metadata.campaignId' AS campaign_id, r ->> '$.metadata.campaignName' AS campaign,
        try_strptime(entry ->> '$.date', '%Y-%m-%d')::DATE AS report_date,
        TRY_CAST(entry ->> '$.localSpend.amount' AS DECIMAL(36, 15)) AS cost
    FROM search_days
    UNION ALL
    SELECT 'social', account_id, file_date, campaign_id, campaign, report_date,
        TRY_CAST(figures ->> '$.costInLocalCurrency' AS DECIMAL(36, 15))
    FROM social LEFT JOIN names USING (account_id, campaign_id)
),
per_pull AS (
    SELECT * FROM reported
    WHERE campaign_id IS NOT NULL AND report_date IS NOT NULL AND cost IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY network, account_id, campaign_id, report_date, file_date
        ORDER BY cost DESC, campaign DESC NULLS LAST
    ) = 1
)
SELECT network, account_id, campaign_id, report_date, last(campaign ORDER BY file_date) AS campaign,
    last(cost ORDER BY file_date)::DOUBLE AS spend,
    (last(cost ORDER BY file_date) - first(cost ORDER BY file_date))::DOUBLE AS restated_by,
    count(*) AS pulls, max(file_date) AS last_pulled_on
FROM per_pull GROUP BY network, account_id, campaign_id, report_date
