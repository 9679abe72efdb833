-- uses: network_kpis
SELECT unnest([1, 2, 3, 4]) AS card_no,
       -- The dashboard's captions.
       unnest(['Mediciones totales', 'Estaciones', 'Monitores', 'Dias de datos']) AS caption,
       unnest([format('{:,}', total_measurements)] || [total_stations, total_monitors, days_of_data]::VARCHAR[])
           AS shown
FROM network_kpis
