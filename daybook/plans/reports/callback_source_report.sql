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
forms AS (
    SELECT code AS request, sort_order,
        coalesce(caption, replace(code, 'Website - ', '')) AS display_name,
        (SELECT count(DISTINCT mobile) FROM new_leads l
         WHERE l.request = code AND lead_date = '2024-12-15') AS leads
    FROM lookups WHERE list_name = 'callback_source'
)
SELECT * FROM forms
UNION ALL
SELECT NULL, NULL, 'Total', coalesce(sum(leads), 0)::BIGINT FROM forms
