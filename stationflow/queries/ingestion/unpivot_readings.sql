-- uses: report_cells
SELECT file_name, row_pos, monitor_code, measured_at, coalesce(cell, '') IN ('', '-', '----', 'N/A', 'NaN') AS blank
FROM report_cells
