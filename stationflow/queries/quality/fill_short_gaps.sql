-- uses: hourly_readings
WITH steps AS (
    SELECT station_id, monitor_code, measured_at AS last_seen, value AS a, lead(value) OVER history AS b,
           (date_diff('hour', measured_at, lead(measured_at) OVER history) - 1)::INT AS gap_hours
    FROM hourly_readings
    WINDOW history AS (PARTITION BY station_id, monitor_code ORDER BY measured_at)
)
SELECT station_id, monitor_code, last_seen + to_hours(k) AS measured_at,
       a + (b - a) * k / (gap_hours + 1) AS value, gap_hours
FROM (SELECT *, unnest(range(1, gap_hours + 1)) AS k FROM steps WHERE gap_hours BETWEEN 1 AND 3)
