SELECT file_name, landed_at, strlen(body) AS n_bytes FROM report_files WHERE ends_with(file_name, '.json')
