WITH days AS (
    SELECT station_id, monitor_code, measured_at::DATE AS day, avg(value) AS mean
    FROM measurements
    WHERE report_type = 'Average' AND isfinite(value)
    GROUP BY ALL
)
SELECT station_id, monitor_code, count(DISTINCT a.day) + 1 AS n_days, min(a.day) AS first_day, max(b.day) AS last_day,
       median((b.mean - a.mean) / (b.day - a.day)) AS slope_per_day
FROM days AS a JOIN days AS b USING (station_id, monitor_code)
WHERE a.day < b.day
GROUP BY station_id, monitor_code
HAVING n_days >= 7
