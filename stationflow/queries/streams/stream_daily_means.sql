-- uses: latest_reading
SELECT station_id, monitor_code, measured_at::DATE AS reading_date,
       count(*) AS n_slots, count(value) AS n_values, avg(value) AS mean, max(value) AS max_value
FROM latest_reading
GROUP BY ALL
