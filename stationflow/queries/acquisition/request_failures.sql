-- uses: download_reports
WITH tries AS (
    SELECT run_id, station_id, attempts, saved, unnest(range(1, attempts + (NOT saved)::INT))::INT AS attempt
    FROM download_reports
)
SELECT DISTINCT
    run_id, station_id, attempt, status_code,
    'HTTP ' || status_code || ': ' || coalesce(body, '') AS message,
    CASE WHEN status_code IS NULL THEN 'No answer is on record.' END AS cause,
    saved AS recovered,
    attempt = attempts AS gave_up
FROM tries LEFT JOIN service_replies USING (run_id, station_id, attempt)
