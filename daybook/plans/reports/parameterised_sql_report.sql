SELECT date_trunc('month', install_date)::DATE AS month_start, media_source, platform,
    count(DISTINCT device_id) AS devices, count(*) AS install_rows
FROM app_installs
WHERE media_source IN ('Website', 'Website-to-App', 'Landing_Page', 'referral', 'x'' OR ''1''=''1')
  AND install_date BETWEEN '2024-03-01' AND '2024-12-15'
GROUP BY ALL
