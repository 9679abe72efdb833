-- uses: consensus_readings
SELECT station_id, monitor_code, monitor_name, count(*) AS n_hours,
       avg(value - consensus) AS bias, avg(abs(value - consensus)) AS mae, sqrt(avg((value - consensus) ** 2)) AS rmse
FROM consensus_readings
GROUP BY ALL
