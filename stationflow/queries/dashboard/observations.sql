SELECT id, measured_at, value, station_id, station_name, monitor_code, monitor_name, unit
FROM measurements LEFT JOIN stations USING (station_id) LEFT JOIN monitors USING (monitor_code)
WHERE value IS NOT NULL
