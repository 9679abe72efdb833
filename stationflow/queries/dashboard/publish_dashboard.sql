-- uses: series_overview, series_histogram, weekday_box
SELECT *
FROM series_overview
NATURAL JOIN (SELECT station_name, monitor_name, count(*) AS n_bins FROM series_histogram GROUP BY ALL)
NATURAL JOIN (
    SELECT station_name, monitor_name, count(*) AS n_boxes, sum(n_outliers)::BIGINT AS n_outliers
    FROM weekday_box
    GROUP BY ALL
)
