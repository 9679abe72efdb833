-- uses: series_describe
SELECT station_name, monitor_name,
       unnest(range(1, 9))::INT AS row_no,
       -- The dashboard's captions.
       unnest(['Conteo', 'Promedio', 'Desv. Estandar', 'Minimo', '25%', 'Mediana', '75%', 'Maximo']) AS statistic,
       unnest([n::VARCHAR] || [printf('%.2f', x) FOR x IN [mean, std, min_value, q25, median, q75, max_value]]) AS shown
FROM series_describe
