SELECT
    round(sum(assets_advised) FILTER (plan_ready_date IS NOT NULL AND isfinite(assets_advised)))
        AS total_assets,
    round(avg(assets_advised) FILTER (plan_ready_date IS NOT NULL AND isfinite(assets_advised)))
        AS avg_assets,
    round(avg(income_lac) FILTER (isfinite(income_lac))) AS avg_income_lac,
    round(avg(age)) AS avg_age
FROM customer_master WHERE system_status = 'Live' AND internal_test_tagging IS NULL
