SELECT *, try_strptime(time_from, '%Y-%m-%d %H:%M') AS starts, try_strptime(time_to, '%Y-%m-%d %H:%M') AS ends
FROM download_runs
WHERE station_ids IS NOT NULL
  AND strftime(starts, '%Y-%m-%d %H:%M') = time_from AND year(starts) >= 1
  AND strftime(ends, '%Y-%m-%d %H:%M') = time_to AND year(ends) >= 1
