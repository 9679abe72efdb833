-- uses: series_points
SELECT station_name, monitor_name, n, mean, std,
       ascending[1] AS min_value,
       ascending[floor((n - 1) * 0.25 + 0.5)::BIGINT + 1] AS q25,
       (ascending[(n + 1) // 2] + ascending[n // 2 + 1]) / 2 AS median,
       ascending[floor((n - 1) * 0.75 + 0.5)::BIGINT + 1] AS q75,
       ascending[n] AS max_value
FROM (
    SELECT station_name, monitor_name,
           count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, list(value ORDER BY value) AS ascending
    FROM series_points
    GROUP BY ALL
)
