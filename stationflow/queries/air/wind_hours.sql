-- uses: hourly_readings
SELECT station_id, measured_at,
       arg_min(value, monitor_code) FILTER (monitor_name = 'Wind Speed') AS speed,
       arg_min(value, monitor_code) FILTER (monitor_name = 'Wind Direction' AND value <= 360) AS direction,
       avg(value) FILTER (monitor_name = 'PM2.5') AS pm25
FROM hourly_readings
WHERE value >= 0
GROUP BY station_id, measured_at
HAVING speed IS NOT NULL AND direction IS NOT NULL
