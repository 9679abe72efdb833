SELECT station_id, monitor_code,
       count(*) AS n_facts,
       count(value) AS n_values,
       count(*) FILTER (NOT isfinite(value)) AS n_non_finite,
       count(stations.station_id) = 0 AS no_station,
       count(monitor_id) = 0 AS no_monitor,
       NOT starts_with(monitor_code, 'S_' || station_id || '_') AS foreign_code
FROM measurements LEFT JOIN stations USING (station_id) LEFT JOIN monitors USING (monitor_code)
GROUP BY station_id, monitor_code
HAVING no_station OR no_monitor OR foreign_code OR n_values = 0 OR n_non_finite > 0
