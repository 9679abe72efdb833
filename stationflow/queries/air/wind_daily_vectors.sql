-- uses: wind_hours
SELECT station_id, reading_date, n_hours, mean_speed,
       sqrt(x * x + y * y) AS vector_speed,
       CASE WHEN vector_speed < 1e-6 THEN NULL WHEN bearing >= 360 - 1e-6 THEN 0 ELSE bearing END AS vector_direction
FROM (
    SELECT station_id, measured_at::DATE AS reading_date, count(*) AS n_hours, avg(speed) AS mean_speed,
           avg(speed * sin(radians(direction))) AS x, avg(speed * cos(radians(direction))) AS y,
           (degrees(atan2(x, y)) + 360) % 360 AS bearing
    FROM wind_hours
    GROUP BY station_id, reading_date
)
