SELECT count(*) AS total_measurements,
       count(DISTINCT station_id) AS total_stations,
       count(DISTINCT monitor_code) AS total_monitors,
       min(measured_at) AS first_date,
       max(measured_at) AS last_date,
       date_sub('day', first_date, last_date) AS days_of_data
FROM measurements
WHERE value IS NOT NULL
