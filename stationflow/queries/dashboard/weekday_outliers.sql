-- uses: boxed_points
SELECT id, station_name, monitor_name, weekday_num, measured_at, value, side FROM boxed_points WHERE side IS NOT NULL
