WITH requests AS (
    SELECT *, string_split(response, ',')[1] AS mobile
    FROM customer_data
    WHERE category_id = 151
      AND NOT regexp_matches(string_split(response, ',')[2], 'test|TEST|Test|dvvfd|website')
),
first_requests AS (
    SELECT * FROM requests WHERE request IS NOT NULL AND mobile <> ''
    QUALIFY row_number() OVER (PARTITION BY mobile ORDER BY created_at, request) = 1
),
accounts AS (
    SELECT *, replace(mobile_number, 'Deleted', '') AS mobile FROM customer_master
    WHERE internal_test_tagging IS NULL AND registration_date IS NOT NULL
),
matched AS (
    SELECT mobile, request, created_at::DATE AS lead_date, min(registration_date) AS registered_on,
        count(agreement_signed_date) AS agreements
    FROM first_requests LEFT JOIN accounts USING (mobile) GROUP BY ALL
)
SELECT request, count(*) AS leads,
    count(*) FILTER (registered_on < lead_date) AS already_registered,
    count(*) FILTER (registered_on >= lead_date) AS converted,
    count(*) FILTER (registered_on >= lead_date AND agreements > 0) AS signed,
    100 * converted / leads AS conversion_pct
FROM matched GROUP BY request
