-- uses: hourly_readings
WITH days AS (
    SELECT station_id, monitor_code, date_trunc('month', reading_date)::DATE AS month_start, monitor_name, reading_date,
           avg(value) AS mean, mean - IF(monitor_name = 'PM2.5', 25, 50) > 1e-9 AS is_over
    FROM hourly_readings
    WHERE value >= 0 AND monitor_name IN ('PM2.5', 'PM10')
    GROUP BY station_id, monitor_code, monitor_name, reading_date
    HAVING count(*) >= 18
), runs AS (
    SELECT *, day(reading_date) - row_number() OVER (
        PARTITION BY station_id, monitor_code, month_start, is_over ORDER BY reading_date
    ) AS run
    FROM days
)
SELECT station_id, monitor_code, month_start, monitor_name,
       count(*) AS valid_days, count(*) FILTER (is_over) AS days_over, max(mean) AS worst_mean,
       max(IF(is_over, run_days, 0)) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY station_id, monitor_code, month_start, is_over, run) AS run_days FROM runs)
GROUP BY ALL
