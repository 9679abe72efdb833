-- uses: file_outcomes, latest_reading
SELECT (SELECT count(*) FROM file_outcomes) AS files_found,
       (SELECT count(*) FROM file_outcomes WHERE status = 'loaded') AS files_loaded,
       (SELECT count(*) FROM file_outcomes WHERE status = 'bad_row') AS files_failed,
       count(*) AS total_measurements,
       count(DISTINCT station_id) AS total_stations,
       count(DISTINCT monitor_code) AS total_monitors,
       min(measured_at) AS first_date,
       max(measured_at) AS last_date
FROM latest_reading
