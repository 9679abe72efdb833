-- uses: series_overview
SELECT DISTINCT
    pick_id, station_name, monitor_name, n IS NOT NULL AS has_data, coalesce(n, 0) AS n, first_at, last_at, unit
FROM series_picks LEFT JOIN series_overview USING (station_name, monitor_name)
