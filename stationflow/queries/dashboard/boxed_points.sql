-- uses: series_points
WITH groups AS (
    SELECT station_name, monitor_name, weekday_num, count(*) AS n, list(value ORDER BY value) AS v
    FROM series_points
    GROUP BY ALL
), boxes AS (
    SELECT station_name, monitor_name, weekday_num,
           [least(greatest(n * p + 0.5, 1), n)::DOUBLE FOR p IN [0.25, 0.5, 0.75]] AS places,
           [v[floor(x)::INT] + (v[ceil(x)::INT] - v[floor(x)::INT]) * (x - floor(x)) FOR x IN places] AS q
    FROM groups
)
SELECT series_points.*, q[1] AS q1, q[2] AS median, q[3] AS q3,
       CASE WHEN q1 - value > 1.5 * (q3 - q1) + 1e-9 THEN 'low'
            WHEN value - q3 > 1.5 * (q3 - q1) + 1e-9 THEN 'high'
       END AS side
FROM series_points JOIN boxes USING (station_name, monitor_name, weekday_num)
