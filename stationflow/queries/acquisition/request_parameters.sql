-- uses: request_manifest
UNPIVOT (
    SELECT run_id, station_id,
           '[' || station_id || ']' AS "ListStationId",
           to_json(monitor_ids)::VARCHAR AS "ListMonitorIds",
           from_ticks::VARCHAR AS "FDate",
           to_ticks::VARCHAR AS "TDate",
           '["' || granularity_minutes || '"]' AS "TB",
           granularity_minutes::VARCHAR AS "ToTB",
           report_type AS "ReportType",
           'true' AS "first",
           take::VARCHAR AS "take",
           skip::VARCHAR AS "skip",
           page::VARCHAR AS "page",
           page_size::VARCHAR AS "pageSize",
           '[' || to_json(station_name)::VARCHAR || ']' AS "ListStationsNames"
    FROM request_manifest
) ON COLUMNS(* EXCLUDE (run_id, station_id)) INTO NAME parameter VALUE text
