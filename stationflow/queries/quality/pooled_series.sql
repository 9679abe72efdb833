-- uses: series_points
SELECT station_name, monitor_name,
       count(*) AS n,
       count(DISTINCT station_id) AS n_stations,
       count(DISTINCT monitor_code) AS n_codes,
       count(DISTINCT [unit]) AS n_units,
       count(DISTINCT report_type) AS n_report_types,
       count(DISTINCT [granularity_minutes]) AS n_granularities,
       count(DISTINCT measured_at) FILTER (at_once > 1) AS n_shared_instants
FROM (SELECT *, count(*) OVER (PARTITION BY station_name, monitor_name, measured_at) AS at_once FROM series_points)
GROUP BY station_name, monitor_name
HAVING greatest(n_stations, n_codes, n_units, n_report_types, n_granularities) > 1
