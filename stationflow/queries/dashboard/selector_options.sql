-- uses: observations
SELECT kind, choice, row_number() OVER (PARTITION BY kind ORDER BY choice) AS list_pos
FROM (
    SELECT 'station' AS kind, station_name AS choice FROM observations
    UNION
    SELECT 'monitor', monitor_name FROM observations
)
WHERE choice IS NOT NULL
