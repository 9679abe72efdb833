-- uses: listed_stations
SELECT DISTINCT run_id, station_id, station_name, len(monitors)::INT AS n_monitors
FROM listed_stations
WHERE problem IS NULL
