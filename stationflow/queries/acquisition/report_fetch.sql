-- uses: download_reports
SELECT * FROM download_reports
