-- uses: report_cells
SELECT station_id, monitor_code,
       count(DISTINCT file_name) AS n_files,
       count(*) AS n_cells,
       count(value) AS n_numbers,
       count(*) FILTER (value < 0) AS n_negative,
       count(*) FILTER (blank) AS n_blank,
       count(*) FILTER (value IS NULL AND NOT blank) AS n_unreadable
FROM (SELECT *, coalesce(cell, '') IN ('', '-', '----', 'N/A', 'NaN') AS blank FROM report_cells)
GROUP BY ALL
