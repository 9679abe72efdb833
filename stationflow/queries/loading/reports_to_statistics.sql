-- uses: reported_points AS series_points, series_describe
SELECT * FROM series_describe
