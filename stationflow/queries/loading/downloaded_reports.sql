-- uses: download_reports
SELECT file_name, run_id AS arrival, body FROM download_reports WHERE saved
