-- uses: report_elements
SELECT file_name, row_pos, list_unique(json_keys(element))::INT AS n_keys, measured_at
FROM report_elements
WHERE measured_at IS NOT NULL
