SELECT station_id, monitor_code, measured_at, value
FROM measurements
WHERE report_type = 'Average' AND granularity_minutes = 60 AND measured_at = date_trunc('hour', measured_at)
