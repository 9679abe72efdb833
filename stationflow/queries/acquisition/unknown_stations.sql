-- uses: listed_stations
SELECT run_id, station_id, min(list_pos) AS list_pos, problem
FROM listed_stations
WHERE problem IS NOT NULL AND station_id IS NOT NULL
GROUP BY ALL
