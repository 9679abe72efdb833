-- uses: series_overview
SELECT station_name, monitor_name,
       CASE WHEN span = 0 THEN 0 ELSE least(199, 200 * elapsed // span) END::INT AS bucket_no,
       count(*) AS n,
       min(measured_at) AS first_at,
       max(measured_at) AS last_at,
       min(value) AS min_value,
       first(measured_at ORDER BY value, measured_at) AS min_at,
       max(value) AS max_value,
       first(measured_at ORDER BY value DESC, measured_at) AS max_at
FROM (
    SELECT station_name, monitor_name, measured_at, value,
           date_diff('microsecond', first_at, measured_at)::HUGEINT AS elapsed,
           date_diff('microsecond', first_at, last_at) AS span
    FROM series_points JOIN series_overview USING (station_name, monitor_name)
)
GROUP BY ALL
