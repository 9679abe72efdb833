-- uses: report_elements
SELECT file_name, row_pos, time_text, list_unique(json_keys(element))::INT AS n_keys FROM report_elements
