-- uses: latest_reading, reporting_stations, label_monitors
SELECT station_name, monitor_name, value
FROM latest_reading JOIN reporting_stations USING (station_id) JOIN label_monitors USING (monitor_code)
WHERE value IS NOT NULL AND monitor_name IS NOT NULL
