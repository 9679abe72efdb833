-- uses: report_cells
SELECT station_id, monitor_code, measured_at, 'Average' AS report_type, 60 AS granularity_minutes,
       value, file_name, row_pos
FROM report_cells
QUALIFY row_number() OVER (PARTITION BY station_id, monitor_code, measured_at ORDER BY file_name DESC, row_pos DESC) = 1
