SELECT DISTINCT device_id, install_time, event_time AS uninstall_time,
    (epoch_us(event_time) - epoch_us(install_time)) // 1000000 AS seconds_kept
FROM app_installs JOIN app_uninstalls USING (device_id)
WHERE event_time BETWEEN install_time AND install_time + INTERVAL 24 HOUR
