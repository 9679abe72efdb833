-- The facts that reports wrote. The ids of new facts are free, and null here.
-- uses: latest_reading
SELECT id, station_id, monitor_code, measured_at, latest_reading.value, file_name, id IS NOT NULL AS was_stored
FROM latest_reading LEFT JOIN measurements USING (station_id, monitor_code, measured_at, report_type)
