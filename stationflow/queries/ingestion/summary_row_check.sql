-- uses: report_cells
WITH found AS (
    SELECT file_name, monitor_code, count(value) AS found_count, min(value) AS found_min, max(value) AS found_max
    FROM (
        SELECT * FROM report_cells
        QUALIFY row_number() OVER (PARTITION BY file_name, monitor_code, measured_at ORDER BY row_pos DESC) = 1
    )
    GROUP BY ALL
), footers AS (
    SELECT * FROM report_elements
    WHERE time_text IN ('Num', 'Minimum', 'Maximum')
    QUALIFY row_number() OVER (PARTITION BY file_name, time_text ORDER BY row_pos DESC) = 1
), figures AS (
    SELECT file_name, time_text, member.key AS monitor_code, TRY_CAST(member.value ->> '$' AS DOUBLE) AS figure
    FROM footers, json_each(element) AS member
    QUALIFY row_number() OVER (PARTITION BY file_name, time_text, member.key ORDER BY member.id DESC) = 1
), stated AS (
    SELECT file_name, monitor_code,
           max(figure) FILTER (time_text = 'Num') AS stated_count,
           max(figure) FILTER (time_text = 'Minimum') AS stated_min,
           max(figure) FILTER (time_text = 'Maximum') AS stated_max
    FROM figures
    WHERE isfinite(figure)
    GROUP BY ALL
)
SELECT file_name, monitor_code, stated_count, found_count, stated_min, found_min, stated_max, found_max
FROM found JOIN stated USING (file_name, monitor_code)
WHERE stated_count != found_count
   OR stated_min != coalesce(found_min, 'infinity'::DOUBLE)
   OR stated_max != coalesce(found_max, 'infinity'::DOUBLE)
