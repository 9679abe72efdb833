-- uses: download_reports
SELECT file_name, arg_max(body, run_id) AS body FROM download_reports WHERE saved GROUP BY ALL
