-- uses: series_overview
SELECT station_name, monitor_name, unit FROM series_overview
