-- uses: hourly_readings
SELECT *, median(value) OVER side_by_side AS consensus
FROM hourly_readings
WHERE monitor_name IS NOT NULL
WINDOW side_by_side AS (PARTITION BY station_id, monitor_name, measured_at)
QUALIFY count(*) OVER side_by_side >= 3
