-- uses: hourly_slots
SELECT hourly_slots.*, measured_at::DATE AS reading_date, monitor_name
FROM hourly_slots LEFT JOIN monitors USING (monitor_code)
WHERE isfinite(value)
