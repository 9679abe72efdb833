-- uses: hourly_readings
SELECT station_id, monitor_code, min(measured_at) AS run_start, max(measured_at) AS run_end,
       count(DISTINCT measured_at) AS n_hours, value
FROM (
    SELECT *,
           measured_at - to_hours(dense_rank() OVER (PARTITION BY station_id, monitor_code, value ORDER BY measured_at))
               AS run
    FROM hourly_readings
    WHERE value != 0
)
GROUP BY station_id, monitor_code, value, run
HAVING n_hours >= 6
