-- uses: report_source
WITH parsed AS (
    SELECT file_name, arrival,
           TRY_CAST(regexp_extract(file_name, '^([0-9]{1,18})_', 1) AS BIGINT) AS station_id,
           (CASE WHEN json_valid(body) THEN body END)::JSON AS document
    FROM report_source
    WHERE ends_with(file_name, '.json')
), unwrapped AS (
    SELECT file_name, arrival, station_id,
           CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
                WHEN json_type(document, 'data') = 'ARRAY' THEN json_extract(document, '$.data[*]')
                WHEN json_type(document, 'Data') = 'ARRAY' THEN json_extract(document, '$.Data[*]')
                WHEN json_type(document, 'records') = 'ARRAY' THEN json_extract(document, '$.records[*]')
                WHEN json_type(document, 'Records') = 'ARRAY' THEN json_extract(document, '$.Records[*]')
                WHEN json_type(document) = 'OBJECT' THEN []
           END AS elements
    FROM parsed
)
SELECT *,
       CASE WHEN station_id IS NULL THEN 'bad_name'
            WHEN elements IS NULL THEN 'bad_json'
            WHEN len([1 FOR element IN elements IF json_type(element) != 'OBJECT']) > 0 THEN 'bad_row'
       END AS defect
FROM unwrapped
