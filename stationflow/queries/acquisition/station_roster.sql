WITH entries AS (
    SELECT roster_id, entry.key, entry.value, entry.type
    FROM roster_files, json_each(CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END) AS entry
    QUALIFY row_number() OVER (PARTITION BY roster_id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT roster_id,
       TRY_CAST(key AS BIGINT) AS station_id,
       coalesce(value ->> 'name', '') AS station_name,
       CASE WHEN json_type(value, 'monitors') = 'ARRAY' THEN value ->> '$.monitors[*]' END AS monitors,
       len(monitors)::INT AS n_monitors
FROM entries
WHERE type = 'OBJECT' AND regexp_full_match(key, '0|[1-9][0-9]{0,17}')
