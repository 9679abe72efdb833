-- uses: download_and_load, merged_monitors, report_station
WITH facts AS (
    SELECT station_id, monitor_code, measured_at, run_id,
           CASE WHEN run_id IS NULL THEN stored.value ELSE loaded.value END AS value
    FROM measurements AS stored
    FULL JOIN download_and_load AS loaded USING (station_id, monitor_code, measured_at, report_type)
), renamed AS (
    SELECT * FROM report_station
    WHERE file_name IN (SELECT arg_max(file_name, arrival) FROM report_cells GROUP BY station_id)
), names AS (
    SELECT station_id, coalesce(renamed.station_name, stations.station_name) AS station_name
    FROM stations FULL JOIN renamed USING (station_id)
)
SELECT station_name, monitor_name, count(*) AS n, count(run_id) AS n_downloaded,
       avg(value) AS mean, min(value) AS min_value, max(value) AS max_value, max(measured_at) AS last_at
FROM facts JOIN names USING (station_id) JOIN merged_monitors USING (monitor_code)
WHERE isfinite(value) AND station_name IS NOT NULL AND monitor_name IS NOT NULL
GROUP BY ALL
