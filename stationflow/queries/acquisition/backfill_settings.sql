-- The runs that fill the gaps, without their ids, which are free.
-- uses: backfill_requests, station_roster
SELECT (SELECT max(roster_id) FROM station_roster WHERE station_id = gap.station_id AND n_monitors > 0) AS roster_id,
       [station_id] AS station_ids,
       strftime(starts, '%Y-%m-%d %H:%M') AS time_from,
       strftime(least(starts + INTERVAL 743 HOURS, gap.time_to), '%Y-%m-%d %H:%M') AS time_to
FROM (SELECT *, unnest(generate_series(time_from, time_to, INTERVAL 31 DAYS)) AS starts FROM backfill_requests) AS gap
