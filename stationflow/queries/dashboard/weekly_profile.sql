-- uses: series_points
SELECT station_name, monitor_name, weekday_num, hour(measured_at)::INT AS hour_of_day,
       count(*) AS n, avg(value) AS mean, median(value) AS median
FROM series_points
GROUP BY ALL
