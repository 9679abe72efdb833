-- uses: wind_hours
SELECT station_id,
       CASE WHEN speed < 0.5 THEN 'calm'
            ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][floor((direction + 22.5) / 45)::INT % 8 + 1]
       END AS sector,
       count(*) AS n_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS time_share,
       avg(speed) AS mean_speed,
       avg(pm25) AS mean_pm25
FROM wind_hours
WHERE pm25 IS NOT NULL
GROUP BY station_id, sector
