SELECT measurements.*, station_name, monitor_name, unit, (isodow(measured_at) - 1)::INT AS weekday_num
FROM measurements JOIN stations USING (station_id) JOIN monitors USING (monitor_code)
WHERE isfinite(value) AND station_name IS NOT NULL AND monitor_name IS NOT NULL
