-- uses: hourly_readings
WITH scores AS (
    SELECT station_id, reading_date, monitor_name, 100 * avg(value) / level AS score
    FROM hourly_readings
    JOIN (VALUES ('PM2.5', 25), ('PM10', 50), ('NO2', 25), ('O3', 35), ('SO2', 15), ('CO', 4))
        AS levels (monitor_name, level) USING (monitor_name)
    WHERE value >= 0
    GROUP BY station_id, reading_date, monitor_name, level
    HAVING count(DISTINCT measured_at) >= 18
)
SELECT station_id, reading_date, count(*) AS n_pollutants, max(score) AS air_index,
       min(monitor_name) FILTER (top - score <= 1e-9) AS dominant
FROM (SELECT *, max(score) OVER (PARTITION BY station_id, reading_date) AS top FROM scores)
GROUP BY ALL
