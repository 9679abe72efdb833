-- uses: hourly_readings
WITH gaps AS (
    SELECT station_id, monitor_code,
           lag(measured_at) OVER (PARTITION BY station_id, monitor_code ORDER BY measured_at) + INTERVAL 1 HOUR
               AS gap_start,
           measured_at - INTERVAL 1 HOUR AS gap_end
    FROM hourly_readings
    QUALIFY gap_start <= gap_end
)
SELECT gaps.*, date_diff('hour', gap_start, gap_end) + 1 AS missing_hours, count(DISTINCT measured_at) AS blank_hours
FROM gaps
LEFT JOIN hourly_slots AS slot
    ON slot.station_id = gaps.station_id AND slot.monitor_code = gaps.monitor_code
    AND isfinite(value) IS NOT TRUE AND measured_at BETWEEN gap_start AND gap_end
GROUP BY ALL
