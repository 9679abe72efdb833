-- uses: station_roster
SELECT run_id, station_id, list_pos::INT AS list_pos, station_name, monitors,
       CASE WHEN station_name IS NULL THEN 'not_in_roster' WHEN monitors IS NULL THEN 'no_monitors' END AS problem
FROM (
    SELECT run_id, roster_id, unnest(station_ids) AS station_id, generate_subscripts(station_ids, 1) - 1 AS list_pos
    FROM download_runs
)
LEFT JOIN station_roster USING (roster_id, station_id)
