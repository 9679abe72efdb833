-- uses: downloaded_reports AS report_source, report_cells
SELECT station_id, monitor_code, measured_at, report_type, value, granularity_minutes, run_id
FROM (SELECT *, arrival AS run_id FROM report_cells) JOIN request_manifest USING (run_id, station_id)
QUALIFY row_number() OVER (
    PARTITION BY station_id, monitor_code, measured_at, report_type ORDER BY run_id DESC, row_pos DESC
) = 1
