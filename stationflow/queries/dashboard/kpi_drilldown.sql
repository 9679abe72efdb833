-- uses: observations
SELECT ['label_month', 'label', 'month', 'all'][grouping(name, month) + 1] AS grain,
       coalesce(name, '') AS label,
       coalesce(month, '') AS period,
       count(*) AS total_measurements,
       count(DISTINCT station_id) AS total_stations,
       count(DISTINCT monitor_code) AS total_monitors,
       min(measured_at) AS first_date,
       max(measured_at) AS last_date
FROM (SELECT *, coalesce(monitor_name, monitor_code) AS name, strftime(measured_at, '%Y-%m') AS month FROM observations)
GROUP BY CUBE (name, month)
HAVING count(*) > 0
