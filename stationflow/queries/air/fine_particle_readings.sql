-- uses: hourly_readings
SELECT * FROM hourly_readings WHERE monitor_name = 'PM2.5' AND value >= 0
