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
social AS (
    SELECT a.account_id, a.file_date, a.r AS figures, c.r AS campaign,
        try(make_date(
            (a.r ->> '$.dateRange.start.year')::INT, (a.r ->> '$.dateRange.start.month')::INT,
            (a.r ->> '$.dateRange.start.day')::INT
        )) AS report_date
    FROM records a JOIN records c USING (account_id, file_date)
    WHERE a.feed = 'ad_analytics' AND c.feed = 'ad_campaigns'
      AND (c.r ->> '$.id') = nullif(regexp_extract(a.r ->> '$.pivotValues[0]', '[0-9]+'), '')
),
search_days AS (
    SELECT account_id, file_date, r, unnest(json_extract(r, '$.granularity[*]')) AS entry
    FROM records
    WHERE feed = 'ad_report' AND (r ->> '$.metadata.campaignStatus') IS DISTINCT FROM 'PAUSED'
),
reported AS (
    SELECT 'search' AS network, account_id, file_date,
        r ->> '$.metadata.campaignName' AS campaign,
        try_strptime(entry ->> '$.date', '%Y-%m-%d')::DATE AS report_date,
        TRY_CAST(entry ->> '$.localSpend.amount' AS DECIMAL(28, 15)) AS cost
    FROM search_days
    UNION ALL
    SELECT 'social', account_id, file_date, campaign ->> '$.name', report_date,
        TRY_CAST(figures ->> '$.costInLocalCurrency' AS DECIMAL(28, 15))
    FROM social
),
costs AS (
    SELECT * FROM reported
    WHERE campaign IS NOT NULL AND report_date IS NOT NULL AND cost IS NOT NULL
    QUALIFY file_date
        = max(file_date) OVER (PARTITION BY network, campaign, report_date, account_id)
),
spent AS (
    SELECT network, campaign, report_date, sum(cost)::DOUBLE AS spend FROM costs GROUP BY ALL
),
attributed AS (
    SELECT *,
        (SELECT count(DISTINCT device_id) FROM app_installs i
         WHERE i.campaign = s.campaign AND install_date = report_date) AS installs,
        (SELECT count(DISTINCT customer_id) FROM customer_master m
         WHERE m.campaign = s.campaign AND registration_date = report_date
           AND internal_test_tagging IS NULL) AS registrations
    FROM spent s
)
SELECT *, spend / nullif(installs, 0) AS cost_per_install,
    spend / nullif(registrations, 0) AS cost_per_registration
FROM attributed
