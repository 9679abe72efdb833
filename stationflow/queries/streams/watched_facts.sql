-- The facts that the downloads give a watched folder's warehouse. The ids of new facts are free, and null here.
-- uses: downloaded_reports AS report_source, report_cells
WITH bodies AS (
    SELECT file_name, arrival, arrival = max(arrival) OVER (PARTITION BY file_name) AS in_folder FROM report_source
), winners AS (
    SELECT *, 'Average' AS report_type
    FROM report_cells JOIN bodies USING (file_name, arrival)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, monitor_code, measured_at
        ORDER BY in_folder DESC, file_name DESC, arrival DESC, row_pos DESC
    ) = 1
)
SELECT id, station_id, monitor_code, measured_at, winners.value, file_name, in_folder, id AS stored_id
FROM winners LEFT JOIN measurements USING (station_id, monitor_code, measured_at, report_type)
