-- uses: latest_reading
SELECT station_id, monitor_code, measured_at,
       CASE WHEN id IS NULL THEN 'insert'
            WHEN stored.value IS NULL AND loaded.value IS NOT NULL THEN 'fill'
            WHEN stored.value IS NOT NULL AND loaded.value IS NULL THEN 'erase'
            WHEN stored.value != loaded.value THEN 'revise'
            WHEN stored.granularity_minutes IS DISTINCT FROM 60 THEN 'regrain'
       END AS change_kind,
       id, stored.value AS old_value, loaded.value AS new_value, file_name
FROM latest_reading AS loaded
LEFT JOIN measurements AS stored USING (station_id, monitor_code, measured_at, report_type)
WHERE change_kind IS NOT NULL
