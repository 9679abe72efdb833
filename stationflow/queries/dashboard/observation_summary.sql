-- uses: observations
SELECT *,
       (SELECT count(*) FROM observations WHERE station_name = default_station AND monitor_name = default_monitor)
           AS default_points
FROM (
    SELECT count(*) AS n_observations,
           count(DISTINCT station_name) AS n_station_names,
           count(DISTINCT monitor_name) AS n_monitor_names,
           min(measured_at) AS first_date,
           max(measured_at) AS last_date,
           min(station_name) AS default_station,
           min(monitor_name) AS default_monitor
    FROM observations
)
