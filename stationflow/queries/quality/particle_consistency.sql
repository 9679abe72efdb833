-- uses: station_levels
SELECT station_id, measured_at::DATE AS reading_date,
       count(*) AS paired_hours,
       count(*) FILTER (fine.level - coarse.level > 1e-9) AS inverted_hours,
       sum(fine.level) / nullif(sum(coarse.level), 0) AS fine_share
FROM station_levels AS fine JOIN station_levels AS coarse USING (station_id, measured_at)
WHERE fine.monitor_name = 'PM2.5' AND coarse.monitor_name = 'PM10' AND fine.level >= 0 AND coarse.level >= 0
GROUP BY ALL
