-- uses: series_points
SELECT id, station_name, monitor_name,
       rank() OVER (PARTITION BY station_name, monitor_name ORDER BY measured_at) AS point_rank,
       measured_at, value
FROM series_points SEMI JOIN series_picks USING (station_name, monitor_name)
