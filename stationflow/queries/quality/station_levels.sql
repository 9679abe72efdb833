-- uses: hourly_readings
SELECT station_id, monitor_name, measured_at, avg(value) AS level
FROM hourly_readings
WHERE monitor_name IS NOT NULL
GROUP BY ALL
