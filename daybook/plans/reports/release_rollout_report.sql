WITH releases AS MATERIALIZED (
    SELECT app_version, string_split(app_version, '.')::INT[] AS number
    FROM (SELECT app_version FROM app_events UNION SELECT app_version FROM customer_master)
    WHERE regexp_full_match(app_version, '(0|[1-9][0-9]{0,3})(\.(0|[1-9][0-9]{0,3})){2}')
),
live AS (
    SELECT * FROM customer_master
    WHERE customer_id IS NOT NULL AND system_status = 'Live' AND internal_test_tagging IS NULL
),
active AS (
    SELECT * FROM live JOIN releases USING (app_version) ANTI JOIN app_uninstalls USING (device_id)
    WHERE device_id IS NOT NULL
),
seen AS (
    SELECT device_id, number, min(event_time)::DATE AS first_on,
        number = min(number) OVER (PARTITION BY device_id) AS is_lowest
    FROM app_events JOIN releases USING (app_version) GROUP BY device_id, number
),
fresh AS (SELECT * FROM active JOIN seen USING (device_id, number) WHERE is_lowest),
upgrades AS (SELECT * FROM seen SEMI JOIN live USING (device_id) WHERE NOT is_lowest),
bookings AS (
    SELECT a.number, customer_id, m.discovery_booking_date AS booked_on
    FROM active a JOIN customer_master m USING (customer_id)
    WHERE m.discovery_booking_date IS NOT NULL
),
clickers AS (
    SELECT DISTINCT customer_id FROM customer_master JOIN app_events USING (device_id)
    WHERE event_name IN (SELECT code FROM lookups WHERE list_name = 'locker_event')
)
SELECT app_version,
    (SELECT count(DISTINCT customer_id) FROM active x WHERE x.number = r.number) AS users,
    (SELECT count(DISTINCT customer_id) FROM fresh x WHERE x.number = r.number) AS fresh,
    (SELECT count(DISTINCT customer_id) FROM fresh x
     WHERE x.number = r.number AND install_date = DATE '2024-12-15') AS fresh_added,
    (SELECT count(*) FROM upgrades x WHERE x.number = r.number) AS upgraded,
    (SELECT count(*) FROM upgrades x
     WHERE x.number = r.number AND first_on = DATE '2024-12-15') AS upgraded_added,
    (SELECT count(DISTINCT customer_id) FROM active x WHERE x.number >= r.number) AS eligible,
    (SELECT count(DISTINCT (customer_id, booked_on)) FROM bookings x
     WHERE x.number >= r.number) AS activated,
    (SELECT count(DISTINCT customer_id) FROM bookings x JOIN clickers USING (customer_id)
     WHERE x.number >= r.number) AS clicked
FROM releases r
