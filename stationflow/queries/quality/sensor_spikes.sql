-- uses: hourly_readings
SELECT station_id, monitor_code, measured_at, value,
       count(*) OVER nearby AS n_window, median(value) OVER nearby AS local_median, mad(value) OVER nearby AS local_mad
FROM hourly_readings
WINDOW nearby AS (
    PARTITION BY station_id, monitor_code ORDER BY measured_at
    RANGE BETWEEN INTERVAL 12 HOURS PRECEDING AND INTERVAL 12 HOURS FOLLOWING
)
QUALIFY n_window >= 13 AND local_mad > 1e-9 AND abs(value - local_median) > 8 * local_mad + 1e-9
