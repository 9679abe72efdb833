-- uses: station_levels
SELECT station_id, a.monitor_name AS label_a, b.monitor_name AS label_b, count(*) AS n_hours,
       CASE WHEN least(max(a.level) - min(a.level), max(b.level) - min(b.level)) >= 1e-9
            THEN corr(a.level, b.level)
       END AS correlation
FROM station_levels AS a JOIN station_levels AS b USING (station_id, measured_at)
WHERE a.monitor_name < b.monitor_name
GROUP BY station_id, label_a, label_b
HAVING n_hours >= 24
