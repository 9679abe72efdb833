-- uses: download_reports
WITH failures AS (
    SELECT run_id, station_id, list_pos, coalesce(problem, 'fetch_failed') AS failure
    FROM listed_stations
    SEMI JOIN valid_runs USING (run_id)
    LEFT JOIN download_reports USING (run_id, station_id)
    WHERE saved IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY list_pos) = 1
)
SELECT run_id,
       CASE WHEN starts IS NULL THEN 'bad_settings' ELSE coalesce(failure, 'ok') END AS status,
       station_id AS failed_station_id,
       coalesce(list_pos, len(valid_runs.station_ids), 0)::INT AS stations_passed
FROM download_runs LEFT JOIN valid_runs USING (run_id) LEFT JOIN failures USING (run_id)
