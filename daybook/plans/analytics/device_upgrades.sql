WITH live AS (
    SELECT * FROM customer_master WHERE system_status = 'Live' AND internal_test_tagging IS NULL
),
seen AS (
    SELECT device_id, app_version, TRY_CAST(string_split(app_version, '.') AS INT[]) AS numbers,
        min(event_time) AS first_seen_at
    FROM app_events
    WHERE regexp_full_match(app_version, '(0|[1-9][0-9]{0,3})(\.(0|[1-9][0-9]{0,3})){2}')
    GROUP BY device_id, app_version
),
owners AS (SELECT device_id, max(customer_id) AS customer_id FROM live GROUP BY device_id)
SELECT device_id, higher.app_version, arg_max(lesser.app_version, lesser.numbers) AS upgraded_from,
    higher.first_seen_at AS upgraded_at, customer_id
FROM seen higher JOIN seen lesser USING (device_id) JOIN owners USING (device_id)
WHERE lesser.numbers < higher.numbers AND customer_id IS NOT NULL
GROUP BY ALL
