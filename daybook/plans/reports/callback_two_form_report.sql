WITH requests AS (
    SELECT *, string_split(response, ',')[1] AS mobile
    FROM customer_data
    WHERE category_id = 151
      AND NOT regexp_matches(string_split(response, ',')[2], 'test|TEST|Test|dvvfd|website')
),
new_leads AS (
    SELECT r.created_at::DATE AS lead_date, r.request, r.mobile
    FROM requests r LEFT JOIN customer_master m ON m.customer_id = r.customer_code
    WHERE m.customer_name IS NULL AND m.internal_test_tagging IS NULL
),
forms (request) AS (VALUES ('Website - Adoption'), ('Website - ITR'))
SELECT DATE '2024-12-15' AS report_date, request,
    count(DISTINCT mobile) FILTER (lead_date = '2024-12-15') AS leads
FROM forms LEFT JOIN new_leads USING (request) GROUP BY request
