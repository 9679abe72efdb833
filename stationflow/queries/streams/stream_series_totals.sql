-- uses: series_points
SELECT station_name, monitor_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, max(value) AS max_value, min(measured_at) AS first_at, max(measured_at) AS last_at
FROM series_points
GROUP BY ALL
