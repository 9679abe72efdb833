SELECT station_id, date_trunc('month', measured_at)::DATE AS month_start,
       count(*) AS n_facts, count(*) FILTER (delay > 48) AS n_late,
       avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours, max(created_at) AS last_written_at
FROM (SELECT *, date_sub('second', measured_at, created_at) / 3600 AS delay FROM measurements)
GROUP BY ALL
