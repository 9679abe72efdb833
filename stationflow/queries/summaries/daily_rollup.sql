-- uses: hourly_readings
SELECT station_id, monitor_code, reading_date, count(*) AS n_hours,
       avg(value) AS mean, min(value) AS min_value, max(value) AS max_value,
       first(measured_at ORDER BY value DESC, measured_at) AS peak_at
FROM hourly_readings
GROUP BY ALL
