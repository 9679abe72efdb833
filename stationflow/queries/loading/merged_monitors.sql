-- The monitor table after a load, without the ids of new monitors, which are free.
-- uses: label_monitors
SELECT label_monitors.*, monitor_id AS previous_id FROM label_monitors LEFT JOIN monitors USING (monitor_code)
UNION ALL
SELECT monitor_code, monitor_name, unit, monitor_id FROM monitors ANTI JOIN label_monitors USING (monitor_code)
