-- The fact table after a load. The ids of new facts are free, and null here.
-- uses: latest_reading
SELECT id, station_id, monitor_code, measured_at,
       CASE WHEN file_name IS NULL THEN stored.value ELSE loaded.value END AS value,
       report_type,
       coalesce(loaded.granularity_minutes, stored.granularity_minutes) AS granularity_minutes,
       CASE WHEN file_name IS NULL THEN stored.created_at ELSE TIMESTAMP '2024-04-02 06:00' END AS created_at
FROM measurements AS stored
FULL JOIN latest_reading AS loaded USING (station_id, monitor_code, measured_at, report_type)
