-- uses: fine_particle_readings, station_roster
WITH RECURSIVE days AS (
    SELECT station_id, reading_date, avg(value) AS mean FROM fine_particle_readings GROUP BY ALL
), neighbours AS (
    SELECT DISTINCT a.station_id, b.station_id AS other
    FROM station_roster AS a JOIN station_roster AS b USING (roster_id)
    WHERE a.station_id != b.station_id
), links AS (
    SELECT a.station_id, other
    FROM neighbours
    JOIN days AS a USING (station_id)
    JOIN days AS b ON b.station_id = other AND b.reading_date = a.reading_date
    GROUP BY ALL
    HAVING count(*) >= 7 AND corr(a.mean, b.mean) >= 0.8
       AND least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 1e-9
), reachable AS (
    SELECT station_id AS origin, station_id FROM days
    UNION
    SELECT origin, other FROM reachable JOIN links USING (station_id)
)
SELECT origin AS station_id, min(reachable.station_id) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.station_id = origin) AS n_links
FROM reachable
GROUP BY origin
