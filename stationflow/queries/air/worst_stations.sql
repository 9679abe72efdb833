-- uses: hourly_readings
SELECT monitor_name, month_start,
       row_number() OVER (PARTITION BY monitor_name, month_start ORDER BY round(mean, 6) DESC, station_id)::INT
           AS place,
       station_id, station_name, n, mean
FROM (
    SELECT monitor_name, date_trunc('month', measured_at)::DATE AS month_start, station_id,
           count(*) AS n, avg(value) AS mean
    FROM hourly_readings
    WHERE value >= 0 AND monitor_name IN ('PM2.5', 'PM10', 'NO2', 'O3', 'SO2', 'CO')
    GROUP BY ALL
)
LEFT JOIN stations USING (station_id)
WHERE n >= 100
QUALIFY place <= 10
