-- uses: rolling_means
SELECT station_id, monitor_code, measured_at::DATE AS reading_date, count(mean_8h) AS n_means, max(mean_8h) AS peak_8h
FROM rolling_means JOIN monitors USING (monitor_code)
WHERE monitor_name = 'O3'
GROUP BY ALL
HAVING n_means >= 18
