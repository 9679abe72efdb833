-- uses: station_levels
SELECT monitor_name, measured_at, count(*) AS n_stations, avg(level) AS mean, min(level) AS min_value,
       median(level) AS median, quantile_cont(level, 0.9) AS p90, max(level) AS max_value
FROM station_levels
GROUP BY ALL
