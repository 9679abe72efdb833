-- uses: report_elements
SELECT file_name, row_pos, station_id,
       CASE WHEN time_text IS NULL THEN 'no_time'
            -- The words that footer rows have in place of a time.
            WHEN regexp_matches(
                time_text, 'Summary|Minimum|MinDate|MinTime|Maximum|MaxDate|MaxTime|Avg|Num|DataPrecent|STD|Count'
            ) THEN 'summary'
            WHEN NOT shaped THEN 'bad_shape'
            ELSE 'impossible_time'
       END AS reason,
       list_unique([key FOR key IN json_keys(element) IF starts_with(key, 'S_')])::INT AS n_cells
FROM report_elements
WHERE measured_at IS NULL
