-- uses: report_cells, report_station
SELECT station_id, station_name, full_name, file_name
FROM report_station
WHERE file_name IN (SELECT max(file_name) FROM report_cells GROUP BY station_id)
