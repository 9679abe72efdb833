-- uses: report_elements
WITH cells AS (
    SELECT file_name, arrival, row_pos, station_id, measured_at,
           member.key AS monitor_code, member.value ->> '$' AS cell
    FROM report_elements, json_each(element) AS member
    WHERE measured_at IS NOT NULL AND starts_with(member.key, 'S_')
    QUALIFY row_number() OVER (PARTITION BY file_name, arrival, row_pos, member.key ORDER BY member.id DESC) = 1
), read AS (
    SELECT *,
           TRY_CAST(regexp_extract(cell, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)
               AS number
    FROM cells
)
SELECT * EXCLUDE (number), CASE WHEN isfinite(number) THEN number END AS value FROM read
