-- uses: station_levels
SELECT *
FROM (
    PIVOT station_levels
    ON monitor_name IN (
        'PM2.5' AS pm25, 'PM10' AS pm10, 'O3' AS o3, 'NO2' AS no2, 'CO' AS co, 'SO2' AS so2,
        'Air Temp' AS air_temp, 'Humidity' AS humidity, 'Wind Speed' AS wind_speed, 'Rain' AS rain
    )
    USING max(level)
)
WHERE coalesce(pm25, pm10, o3, no2, co, so2, air_temp, humidity, wind_speed, rain) IS NOT NULL
