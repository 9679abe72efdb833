-- uses: report_documents
SELECT DISTINCT
    file_name,
    station_id,
    split_part(stem, '_', 2) AS station_name,
    CASE WHEN before_range = stem THEN station_name
         ELSE replace(regexp_replace(before_range, '^[0-9]+_?', ''), '_', ' ')
    END AS full_name
FROM (
    SELECT *,
           left(file_name, -5) AS stem,
           regexp_replace(stem, '_\d{4}-\d\d-\d\d_\d\d-\d\d_to_\d{4}-\d\d-\d\d_\d\d-\d\d$', '') AS before_range
    FROM report_documents
    WHERE station_id IS NOT NULL
)
