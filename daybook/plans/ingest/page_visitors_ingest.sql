WITH parsed AS (
    SELECT *, file_updated::DATE AS file_date,
        CASE WHEN json_valid(body) THEN json_extract(body, CASE WHEN feed = 'ad_report'
            THEN '$.data.reportingDataResponse.row' ELSE '$.elements' END) END AS items
    FROM landed_files
),
pulls AS (SELECT * FROM parsed WHERE json_type(items) = 'ARRAY'),
records AS (
    SELECT file_id, account_id, file_updated, unnest(json_extract(items, '$[*]')) AS r
    FROM pulls WHERE feed = 'page_stats'
),
ended AS (
    SELECT *, epoch_ms(TRY_CAST(r ->> '$.timeRange.end' AS BIGINT)) AS ends_at,
        json_extract(r, '$.totalPageStatistics.views') AS v
    FROM records WHERE ends_at >= file_updated - INTERVAL 400 DAY
),
candidates AS (
    SELECT DISTINCT file_id, account_id, ends_at AS created_at,
        coalesce(TRY_CAST(v ->> '$.overviewPageViews.pageViews' AS BIGINT), 0)
            AS overview_page_views_total,
        coalesce(TRY_CAST(v ->> '$.desktopOverviewPageViews.pageViews' AS BIGINT), 0)
            AS overview_page_views_desktop,
        coalesce(TRY_CAST(v ->> '$.mobileOverviewPageViews.pageViews' AS BIGINT), 0)
            AS overview_page_views_mobile,
        coalesce(TRY_CAST(v ->> '$.overviewPageViews.uniquePageViews' AS BIGINT), 0)
            AS overview_unique_visitors_total,
        coalesce(TRY_CAST(v ->> '$.desktopOverviewPageViews.uniquePageViews' AS BIGINT), 0)
            AS overview_unique_visitors_desktop,
        coalesce(TRY_CAST(v ->> '$.mobileOverviewPageViews.uniquePageViews' AS BIGINT), 0)
            AS overview_unique_visitors_mobile,
        coalesce(TRY_CAST(v ->> '$.lifeAtPageViews.pageViews' AS BIGINT), 0)
            AS life_page_views_total,
        coalesce(TRY_CAST(v ->> '$.desktopLifeAtPageViews.pageViews' AS BIGINT), 0)
            AS life_page_views_desktop,
        coalesce(TRY_CAST(v ->> '$.mobileLifeAtPageViews.pageViews' AS BIGINT), 0)
            AS life_page_views_mobile,
        NULL::BIGINT AS life_unique_visitors_total,
        NULL::BIGINT AS life_unique_visitors_desktop,
        NULL::BIGINT AS life_unique_visitors_mobile,
        coalesce(TRY_CAST(v ->> '$.jobsPageViews.pageViews' AS BIGINT), 0)
            AS jobs_page_views_total,
        coalesce(TRY_CAST(v ->> '$.desktopJobsPageViews.pageViews' AS BIGINT), 0)
            AS jobs_page_views_desktop,
        coalesce(TRY_CAST(v ->> '$.mobileJobsPageViews.pageViews' AS BIGINT), 0)
            AS jobs_page_views_mobile,
        coalesce(TRY_CAST(v ->> '$.jobsPageViews.uniquePageViews' AS BIGINT), 0)
            AS jobs_unique_visitors_total,
        coalesce(TRY_CAST(v ->> '$.desktopJobsPageViews.uniquePageViews' AS BIGINT), 0)
            AS jobs_unique_visitors_desktop,
        coalesce(TRY_CAST(v ->> '$.mobileJobsPageViews.uniquePageViews' AS BIGINT), 0)
            AS jobs_unique_visitors_mobile,
        coalesce(TRY_CAST(v ->> '$.allPageViews.pageViews' AS BIGINT), 0)
            AS total_page_views_total,
        coalesce(TRY_CAST(v ->> '$.allDesktopPageViews.pageViews' AS BIGINT), 0)
            AS total_page_views_desktop,
        coalesce(TRY_CAST(v ->> '$.allMobilePageViews.pageViews' AS BIGINT), 0)
            AS total_page_views_mobile,
        coalesce(TRY_CAST(v ->> '$.allPageViews.uniquePageViews' AS BIGINT), 0)
            AS total_unique_visitors_total,
        coalesce(TRY_CAST(v ->> '$.allDesktopPageViews.uniquePageViews' AS BIGINT), 0)
            AS total_unique_visitors_desktop,
        coalesce(TRY_CAST(v ->> '$.allMobilePageViews.uniquePageViews' AS BIGINT), 0)
            AS total_unique_visitors_mobile
    FROM ended
)
SELECT * EXCLUDE (file_id) FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM candidates e
    WHERE e.account_id = c.account_id AND e.file_id < c.file_id AND e.created_at >= c.created_at
)
