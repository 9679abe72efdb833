SELECT date_trunc('month', measured_at)::DATE AS month_start,
       count(*) AS n_facts,
       count(value) AS n_values,
       count(DISTINCT station_id) AS n_stations,
       count(DISTINCT monitor_code) AS n_monitors,
       count(*) FILTER (stations.station_id IS NOT NULL AND monitor_id IS NOT NULL) AS n_linked,
       min(id) AS min_id,
       max(id) AS max_id,
       min(measured_at) AS first_at,
       max(measured_at) AS last_at
FROM measurements LEFT JOIN stations USING (station_id) LEFT JOIN monitors USING (monitor_code)
GROUP BY ALL
