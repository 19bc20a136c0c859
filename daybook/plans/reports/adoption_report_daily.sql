WITH real_rows AS (SELECT * FROM customer_master WHERE internal_test_tagging IS NULL),
tagged AS (
    SELECT device_id FROM customer_master
    WHERE internal_test_tagging IS NOT NULL AND device_id IS NOT NULL
),
test_only AS (SELECT device_id FROM tagged EXCEPT SELECT device_id FROM real_rows),
active AS (
    SELECT * FROM customer_master
    WHERE system_status = 'Live' AND internal_test_tagging IS NULL AND customer_id IS NOT NULL
      AND device_id IS NOT NULL
      AND device_id NOT IN (SELECT device_id FROM app_uninstalls WHERE device_id IS NOT NULL)
),
installed AS (SELECT * FROM app_installs WHERE install_date = '2024-12-15'),
devices AS (
    SELECT device_id, min(app_version) AS least_version,
        min(event_time) FILTER (app_version = '2.5.2')::DATE AS newest_since
    FROM app_events GROUP BY device_id
),
fresh_rows AS (
    SELECT * FROM active JOIN devices USING (device_id)
    WHERE app_version = '2.5.2' AND least_version = '2.5.2'
),
upgrades AS (
    SELECT * FROM devices
    WHERE newest_since IS NOT NULL AND least_version < '2.5.2' AND device_id IN (
        SELECT device_id FROM real_rows WHERE system_status = 'Live' AND customer_id IS NOT NULL
    )
),
counts AS (SELECT
    (SELECT count(DISTINCT device_id) FROM installed ANTI JOIN tagged USING (device_id))
        AS installs,
    (SELECT count(DISTINCT device_id) FROM installed ANTI JOIN test_only USING (device_id)
     WHERE platform = 'ios') AS ios,
    (SELECT count(DISTINCT device_id) FROM installed ANTI JOIN test_only USING (device_id)
     WHERE platform = 'android') AS android,
    (SELECT count(DISTINCT customer_id) FROM real_rows
     WHERE registration_date = '2024-12-15') AS registrations,
    (SELECT count(DISTINCT customer_id) FROM real_rows
     WHERE registration_date = '2024-12-15' AND install_date = '2024-12-15') AS same_day,
    (SELECT count(DISTINCT customer_id) FROM real_rows
     WHERE score_completed_at::DATE = '2024-12-15') AS scores,
    (SELECT count(DISTINCT customer_id) FROM real_rows
     WHERE agreement_signed_date = '2024-12-15') AS agreements,
    (SELECT count(DISTINCT device_id) FROM app_uninstalls ANTI JOIN test_only USING (device_id)
     WHERE event_date = '2024-12-15') AS uninstalls,
    (SELECT count(DISTINCT customer_id) FROM active WHERE app_version = '2.4.1') AS users_241,
    (SELECT count(DISTINCT customer_id) FROM active WHERE app_version = '2.5.0') AS users_250,
    (SELECT count(DISTINCT customer_id) FROM active WHERE app_version = '2.5.1') AS users_251,
    (SELECT count(DISTINCT customer_id) FROM active WHERE app_version = '2.5.2') AS users_252,
    (SELECT count(DISTINCT customer_id) FROM active WHERE app_version >= '2.5.0') AS users_from_250,
    (SELECT count(DISTINCT customer_id) FROM fresh_rows) AS fresh,
    (SELECT count(DISTINCT customer_id) FROM fresh_rows
     WHERE install_date = '2024-12-15') AS fresh_added,
    (SELECT count(*) FROM upgrades) AS upgraded,
    (SELECT count(*) FROM upgrades
     WHERE newest_since = '2024-12-15') AS upgraded_added
)
SELECT installs, ios, android, registrations, same_day, registrations - same_day AS spill_over,
    round_even(100 * same_day / nullif(installs, 0), 0)::BIGINT AS same_day_pct, scores,
    round_even(100 * scores / nullif(registrations, 0), 0)::BIGINT AS score_pct,
    agreements, uninstalls, users_241, users_250, users_251, users_252, users_from_250,
    fresh, fresh_added, upgraded, upgraded_added,
    fresh_added + (SELECT count(*) FROM upgrades WHERE newest_since = '2024-12-15') AS added
FROM counts
