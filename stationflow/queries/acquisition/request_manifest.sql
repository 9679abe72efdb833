-- uses: valid_runs, listed_stations
SELECT DISTINCT
    run_id,
    station_id,
    nullif(station_name, '') AS station_name,
    monitors AS monitor_ids,
    date_diff('second', TIMESTAMP '0001-01-01', starts) * 10000000 AS from_ticks,
    date_diff('second', TIMESTAMP '0001-01-01', ends) * 10000000 AS to_ticks,
    coalesce(granularity_minutes, 60) AS granularity_minutes,
    coalesce(report_type, 'Average') AS report_type,
    coalesce(take, 0) AS take,
    coalesce(page_size, 0) AS page_size,
    0 AS skip,
    1 AS page
FROM valid_runs JOIN listed_stations USING (run_id)
WHERE problem IS NULL
