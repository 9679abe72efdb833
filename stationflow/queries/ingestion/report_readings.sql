-- uses: report_cells
SELECT file_name, row_pos, monitor_code, station_id, measured_at, value FROM report_cells
