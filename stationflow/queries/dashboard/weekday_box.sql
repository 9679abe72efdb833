-- uses: boxed_points
SELECT station_name, monitor_name, weekday_num,
       -- The dashboard's captions.
       ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][weekday_num + 1] AS weekday_name,
       count(*) AS n, q1, median, q3,
       least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
       greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high,
       count(side) AS n_outliers
FROM boxed_points
GROUP BY station_name, monitor_name, weekday_num, q1, median, q3
