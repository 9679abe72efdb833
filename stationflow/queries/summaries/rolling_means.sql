-- uses: hourly_readings
SELECT station_id, monitor_code, measured_at, value,
       count(*) OVER short AS n_8h, CASE WHEN n_8h >= 6 THEN avg(value) OVER short END AS mean_8h,
       count(*) OVER long AS n_24h, CASE WHEN n_24h >= 18 THEN avg(value) OVER long END AS mean_24h
FROM hourly_readings
WINDOW short AS (PARTITION BY station_id, monitor_code ORDER BY measured_at RANGE INTERVAL 7 HOURS PRECEDING),
       long AS (PARTITION BY station_id, monitor_code ORDER BY measured_at RANGE INTERVAL 23 HOURS PRECEDING)
