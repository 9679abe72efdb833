SELECT code.key AS monitor_code,
       CASE WHEN json_exists(code.value, 'label') THEN code.value ->> 'label' ELSE code.key END AS monitor_name,
       CASE WHEN json_exists(code.value, 'unit') THEN code.value ->> 'unit' ELSE '' END AS unit,
       catalog_id
FROM (SELECT catalog_id, (CASE WHEN json_valid(body) THEN body END) -> 'stations' AS listed FROM catalog_files),
     json_each(listed) AS station,
     json_each(station.value -> 'codes') AS code
WHERE json_type(listed) = 'OBJECT' AND json_type(station.value, 'codes') = 'OBJECT' AND code.type = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY code.key ORDER BY catalog_id DESC, station.id DESC, code.id DESC) = 1
