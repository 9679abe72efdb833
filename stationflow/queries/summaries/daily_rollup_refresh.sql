-- uses: daily_rollup, merged_measurements
SELECT station_id, monitor_code, reading_date,
       coalesce(stored.n_hours, 0) AS old_hours, stored.mean AS old_mean,
       coalesce(merged.n_hours, 0) AS new_hours, merged.mean AS new_mean
FROM (SELECT DISTINCT station_id, monitor_code, measured_at::DATE AS reading_date FROM report_cells)
LEFT JOIN daily_rollup AS stored USING (station_id, monitor_code, reading_date)
LEFT JOIN (
    SELECT station_id, monitor_code, measured_at::DATE AS reading_date, count(*) AS n_hours, avg(value) AS mean
    FROM merged_measurements
    WHERE report_type = 'Average' AND granularity_minutes = 60
      AND measured_at = date_trunc('hour', measured_at) AND isfinite(value)
    GROUP BY ALL
) AS merged USING (station_id, monitor_code, reading_date)
