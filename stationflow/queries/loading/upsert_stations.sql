-- uses: reporting_stations
SELECT station_id,
       coalesce(reporting_stations.station_name, stations.station_name) AS station_name,
       coalesce(stations.created_at, TIMESTAMP '2024-04-02 06:00') AS created_at,
       stations.station_id IS NULL AS is_new,
       full_name
FROM stations FULL JOIN reporting_stations USING (station_id)
