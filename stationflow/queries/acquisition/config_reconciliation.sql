-- uses: station_roster, monitor_catalog
WITH requested AS (SELECT DISTINCT unnest(monitors) AS monitor_code FROM station_roster),
facts AS (SELECT monitor_code, count(*) AS n, count(value) AS filled FROM measurements GROUP BY ALL)
SELECT monitor_code,
       requested.monitor_code IS NOT NULL AS in_roster,
       catalog_id IS NOT NULL AS in_catalog,
       monitor_id IS NOT NULL AS registered,
       coalesce(n, 0) AS n_facts,
       coalesce(filled, 0) AS n_values,
       in_catalog AND registered
           AND (m.monitor_name IS DISTINCT FROM c.monitor_name OR m.unit IS DISTINCT FROM c.unit) AS stale
FROM requested
FULL JOIN monitor_catalog AS c USING (monitor_code)
FULL JOIN monitors AS m USING (monitor_code)
FULL JOIN facts USING (monitor_code)
WHERE monitor_code IS NOT NULL
