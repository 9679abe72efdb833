-- uses: report_documents
WITH elements AS (
    SELECT file_name, arrival, station_id,
           (generate_subscripts(elements, 1) - 1)::INT AS row_pos, unnest(elements) AS element
    FROM report_documents
    WHERE defect IS NULL
), timed AS (
    SELECT *,
           element ->> 'datetime' AS time_text,
           regexp_full_match(time_text, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') AS shaped,
           try_strptime(replace(time_text, ' 24:', ' 00:'), '%d-%m-%Y %H:%M') AS as_written,
           as_written + to_days(contains(time_text, ' 24:')::INT) AS rolled
    FROM elements
)
SELECT * EXCLUDE (as_written, rolled),
       CASE WHEN shaped AND year(as_written) >= 1 AND year(rolled) <= 9999 THEN rolled END AS measured_at
FROM timed
