-- uses: hourly_slots
WITH in_service AS (
    SELECT station_id, monitor_code,
           unnest(generate_series(min(measured_at), max(measured_at), INTERVAL 1 HOUR)) AS measured_at
    FROM hourly_slots
    GROUP BY station_id, monitor_code
)
SELECT station_id, monitor_code, date_trunc('month', measured_at)::DATE AS month_start,
       count(DISTINCT measured_at) AS expected_hours,
       count(hourly_slots.measured_at) AS reported_hours,
       count(*) FILTER (isfinite(value)) AS valid_hours,
       valid_hours / expected_hours AS capture
FROM in_service LEFT JOIN hourly_slots USING (station_id, monitor_code, measured_at)
GROUP BY station_id, monitor_code, month_start
