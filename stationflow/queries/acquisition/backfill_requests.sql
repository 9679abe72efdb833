-- uses: hourly_slots
SELECT station_id,
       previous + INTERVAL 1 HOUR AS time_from,
       measured_at - INTERVAL 1 HOUR AS time_to,
       date_diff('hour', previous, measured_at) - 1 AS n_hours,
       date_diff('second', TIMESTAMP '0001-01-01', time_from) * 10000000 AS from_ticks,
       date_diff('second', TIMESTAMP '0001-01-01', time_to) * 10000000 AS to_ticks
FROM (SELECT *, lag(measured_at) OVER (PARTITION BY station_id ORDER BY measured_at) AS previous FROM hourly_slots)
WHERE n_hours > 0
