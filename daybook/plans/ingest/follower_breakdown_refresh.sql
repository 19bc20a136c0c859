WITH parsed AS (
    SELECT *, file_updated::DATE AS file_date,
        CASE WHEN json_valid(body) THEN json_extract(body, CASE WHEN feed = 'ad_report'
            THEN '$.data.reportingDataResponse.row' ELSE '$.elements' END) END AS items
    FROM landed_files
),
pulls AS (SELECT * FROM parsed WHERE json_type(items) = 'ARRAY'),
breakdowns AS (
    SELECT account_id, arg_max(json_extract(items, '$[0]'), file_id) AS breakdown FROM pulls
    WHERE feed = 'follower_dims' AND json_array_length(items) > 0 GROUP BY account_id
),
dimensions AS (
    SELECT *, unnest([
        ['seniority', 'followerCountsBySeniority', 'seniority'],
        ['industry', 'followerCountsByIndustry', 'industry'],
        ['job_function', 'followerCountsByFunction', 'function'],
        ['geo', 'followerCountsByGeo', 'geo'],
        ['company_size', 'followerCountsByStaffCountRange', 'staffCountRange']
    ]) AS d
    FROM breakdowns
),
entries AS (
    SELECT account_id, d, unnest(json_extract(json_extract(breakdown, d[2]), '$[*]')) AS entry
    FROM dimensions
),
labelled AS (
    SELECT account_id, d[1] AS dimension, coalesce(caption, entry ->> d[3]) AS display_name,
        TRY_CAST(entry ->> '$.followerCounts.organicFollowerCount' AS BIGINT) AS total_followers
    FROM entries LEFT JOIN lookups ON list_name = d[1] AND code = (entry ->> d[3])
)
SELECT account_id, dimension,
    (row_number() OVER (
        PARTITION BY account_id, dimension
        ORDER BY total_followers DESC NULLS LAST, display_name NULLS LAST
    ))::INT AS place,
    display_name, total_followers
FROM labelled
