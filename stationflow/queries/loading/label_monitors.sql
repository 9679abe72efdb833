-- uses: report_cells, monitor_catalog
SELECT monitor_code,
       CASE WHEN catalog_id IS NULL THEN monitor_code ELSE monitor_name END AS monitor_name,
       CASE WHEN catalog_id IS NULL THEN '' ELSE unit END AS unit
FROM (SELECT DISTINCT monitor_code FROM report_cells) LEFT JOIN monitor_catalog USING (monitor_code)
