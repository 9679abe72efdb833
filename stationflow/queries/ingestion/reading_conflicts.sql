-- uses: report_cells
SELECT station_id, monitor_code, measured_at,
       count(*) AS n_readings,
       count(DISTINCT file_name) AS n_files,
       max(file_name) AS winning_file,
       last(value ORDER BY file_name, row_pos) AS winning_value,
       last(file_name ORDER BY arrival, file_name) AS newest_file,
       last(value ORDER BY arrival, file_name, row_pos) AS newest_value,
       winning_value IS DISTINCT FROM newest_value AS shadowed
FROM report_cells
GROUP BY station_id, monitor_code, measured_at
HAVING count(DISTINCT coalesce(value, 'infinity'::DOUBLE)) > 1
