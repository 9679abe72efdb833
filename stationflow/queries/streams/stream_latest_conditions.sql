SELECT station_id, monitor_code, monitor_name,
       max(measured_at) FILTER (isfinite(value)) AS latest_at,
       arg_max(value, measured_at) FILTER (isfinite(value)) AS latest_value,
       latest_at IS NULL OR latest_at < max(max(measured_at)) OVER () - INTERVAL 24 HOURS AS silent
FROM measurements LEFT JOIN monitors USING (monitor_code)
WHERE report_type = 'Average'
GROUP BY station_id, monitor_code, monitor_name
