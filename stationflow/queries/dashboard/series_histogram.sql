-- uses: series_points
SELECT station_name, monitor_name, bin_no,
       lo + (hi - lo) * bin_no / 30 AS bin_low, lo + (hi - lo) * (bin_no + 1) / 30 AS bin_high, count(*) AS n
FROM (
    SELECT station_name, monitor_name,
           min(value) OVER whole AS lo,
           max(value) OVER whole AS hi,
           CASE WHEN hi = lo THEN 0 ELSE least(29, floor((value - lo) * 30 / (hi - lo))) END::INT AS bin_no
    FROM series_points
    WINDOW whole AS (PARTITION BY station_name, monitor_name)
)
GROUP BY ALL
