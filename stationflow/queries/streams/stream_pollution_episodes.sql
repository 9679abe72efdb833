-- uses: fine_particle_readings
WITH high AS (
    SELECT station_id, measured_at, max(value) AS highest,
           lag(measured_at) OVER (PARTITION BY station_id ORDER BY measured_at) < measured_at - INTERVAL 2 HOURS
               AS opens
    FROM fine_particle_readings
    WHERE value > 35
    GROUP BY station_id, measured_at
)
SELECT station_id, min(measured_at) AS started_at, max(measured_at) AS ended_at,
       count(*) AS high_hours, max(highest) AS peak
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY measured_at) AS episode FROM high)
GROUP BY station_id, episode
HAVING high_hours >= 3
