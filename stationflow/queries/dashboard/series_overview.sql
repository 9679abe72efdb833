-- uses: series_points
SELECT station_name, monitor_name,
       coalesce(first(unit ORDER BY measured_at, monitor_code), '') AS unit,
       count(*) AS n, avg(value) AS mean, min(measured_at) AS first_at, max(measured_at) AS last_at
FROM series_points
GROUP BY station_name, monitor_name
