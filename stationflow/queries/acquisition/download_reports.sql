-- uses: request_manifest
WITH tries AS (
    SELECT run_id, station_id, station_name, time_from, time_to,
           unnest(range(greatest(coalesce(max_attempts, 3), 0) + 1)) AS try
    FROM request_manifest JOIN download_runs USING (run_id)
)
SELECT tries.run_id,
       tries.station_id,
       try::INT AS attempts,
       status_code,
       coalesce(status_code BETWEEN 200 AND 299, false) AS saved,
       CASE WHEN saved THEN replace(concat(
           tries.station_id, '_', station_name, '_', replace(time_from || '_to_' || time_to, ':', '-'), '.json'
       ), ' ', '_') END AS file_name,
       CASE WHEN saved THEN coalesce(reply.body, '') END AS body
FROM tries
LEFT JOIN service_replies AS reply
    ON reply.run_id = tries.run_id AND reply.station_id = tries.station_id AND attempt = try AND try > 0
QUALIFY row_number() OVER (PARTITION BY tries.run_id, tries.station_id ORDER BY NOT saved, IF(saved, try, -try)) = 1
