WITH real_rows AS (SELECT * FROM customer_master WHERE internal_test_tagging IS NULL),
tagged AS (
    SELECT device_id FROM customer_master
    WHERE internal_test_tagging IS NOT NULL AND device_id IS NOT NULL
),
test_only AS (SELECT device_id FROM tagged EXCEPT SELECT device_id FROM real_rows),
days AS (
    SELECT unnest(generate_series(DATE '2024-03-01', DATE '2024-12-15', INTERVAL 1 DAY))::DATE
        AS report_date
),
counts AS (SELECT report_date,
    (SELECT count(DISTINCT device_id) FROM app_installs ANTI JOIN tagged USING (device_id)
     WHERE install_date = report_date) AS installs,
    (SELECT count(DISTINCT device_id) FROM app_installs ANTI JOIN test_only USING (device_id)
     WHERE install_date = report_date AND platform = 'ios') AS ios,
    (SELECT count(DISTINCT device_id) FROM app_installs ANTI JOIN test_only USING (device_id)
     WHERE install_date = report_date AND platform = 'android') AS android,
    (SELECT count(DISTINCT customer_id) FROM real_rows WHERE registration_date = report_date)
        AS registrations,
    (SELECT count(DISTINCT customer_id) FROM real_rows
     WHERE registration_date = report_date AND install_date = report_date) AS same_day,
    (SELECT count(DISTINCT customer_id) FROM real_rows WHERE score_completed_at::DATE = report_date)
        AS scores,
    (SELECT count(DISTINCT customer_id) FROM real_rows WHERE agreement_signed_date = report_date)
        AS agreements,
    (SELECT count(DISTINCT device_id) FROM app_uninstalls ANTI JOIN test_only USING (device_id)
     WHERE event_date = report_date) AS uninstalls
    FROM days
)
SELECT report_date, installs, ios, android, registrations, same_day,
    registrations - same_day AS spill_over, scores, agreements, uninstalls,
    round_even(100 * registrations / nullif(installs, 0), 0)::BIGINT AS registration_pct,
    round_even(100 * same_day / nullif(installs, 0), 0)::BIGINT AS same_day_pct,
    round_even(100 * spill_over / nullif(registrations, 0), 0)::BIGINT AS spill_over_pct,
    round_even(100 * scores / nullif(registrations, 0), 0)::BIGINT AS score_pct
FROM counts
