-- uses: series_points, series_overview, series_histogram, weekday_box, weekday_outliers, series_stats_table
WITH selections AS (
    SELECT min(pick_id) AS pick_id, station_name, monitor_name FROM series_picks GROUP BY ALL
), line AS (
    SELECT id, station_name, monitor_name, measured_at, value,
           row_number() OVER (PARTITION BY station_name, monitor_name ORDER BY measured_at, id) AS item_no
    FROM series_points
), items AS (
    SELECT 'line' AS panel, * FROM line
    UNION ALL BY NAME
    SELECT 'outlier' AS panel, * FROM line SEMI JOIN weekday_outliers USING (id)
    UNION ALL BY NAME
    SELECT 'histogram' AS panel, station_name, monitor_name, n, bin_no AS item_no, bin_low AS low, bin_high AS high
    FROM series_histogram
    UNION ALL BY NAME
    SELECT 'box' AS panel, station_name, monitor_name, n, whisker_low, whisker_high, weekday_num AS item_no,
           weekday_name AS caption, median AS value, q1 AS low, q3 AS high
    FROM weekday_box
    UNION ALL BY NAME
    SELECT 'statistics' AS panel, station_name, monitor_name, shown, row_no AS item_no, statistic AS caption
    FROM series_stats_table
)
SELECT pick_id, station_name, monitor_name, unit,
       coalesce(items.panel, 'no_data') AS panel,
       coalesce(item_no, 0) AS item_no,
       IF(items.panel IS NULL, 'No hay datos para esta combinacion', caption) AS caption,
       measured_at, value, items.n, low, high, whisker_low, whisker_high,
       IF(items.panel IS NULL, 'Sin datos', shown) AS shown
FROM selections
LEFT JOIN series_overview USING (station_name, monitor_name)
LEFT JOIN items USING (station_name, monitor_name)
