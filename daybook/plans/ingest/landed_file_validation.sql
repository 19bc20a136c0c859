WITH files AS (
    SELECT *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document,
        json_extract(
            document, if(feed = 'ad_report', '$.data.reportingDataResponse.row', '$.elements')
        ) AS items
    FROM landed_files
    WHERE feed IN (
        'ad_campaigns', 'ad_analytics', 'ad_report', 'followers', 'page_stats', 'follower_dims'
    )
)
SELECT file_id, feed,
    CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
         WHEN document IS NULL THEN 'malformed'
         WHEN json_type(items) IS DISTINCT FROM 'ARRAY' THEN 'no_payload'
         ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'ok' THEN json_array_length(items)::BIGINT END AS records,
    verdict = 'ok' AND file_id > min(file_id) OVER (PARTITION BY feed, filename, body) AS redelivery
FROM files
