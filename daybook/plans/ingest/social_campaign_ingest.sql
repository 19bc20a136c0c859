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
typed AS (
    SELECT account_id, report_date, campaign ->> '$.id' AS campaign_id,
        campaign ->> '$.name' AS campaign_name, campaign ->> '$.costType' AS cost_type,
        campaign ->> '$.status' AS status,
        TRY_CAST(campaign ->> '$.unitCost.amount' AS DOUBLE) AS unit_cost,
        nullif(regexp_extract(figures ->> '$.pivotValues[1]', '[0-9]+'), '') AS company_id,
        TRY_CAST(figures ->> '$.impressions' AS BIGINT) AS impressions,
        TRY_CAST(figures ->> '$.clicks' AS BIGINT) AS clicks,
        TRY_CAST(figures ->> '$.companyPageClicks' AS BIGINT) AS company_page_clicks,
        TRY_CAST(figures ->> '$.costInLocalCurrency' AS DOUBLE) AS total_cost,
        TRY_CAST(figures ->> '$.conversionValueInLocalCurrency' AS DOUBLE) AS conversion_value,
        round(total_cost * 1000000)::BIGINT AS micros
    FROM social
)
-- Each ratio is one division of whole numbers, so a tie is exact.
SELECT * EXCLUDE (micros),
    round_even(10000 * clicks / nullif(impressions, 0), 0) / 100 AS ctr,
    round_even(micros / nullif(10000 * clicks, 0), 0) / 100 AS cpc,
    round_even(micros / nullif(10 * impressions, 0), 0) / 100 AS cpm
FROM typed
