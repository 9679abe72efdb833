-- The documents to parse. A file name and an arrival identify one.
SELECT file_name, landed_at AS arrival, body FROM report_files
