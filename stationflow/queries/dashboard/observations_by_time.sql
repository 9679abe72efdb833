-- uses: observations
SELECT id, rank() OVER (ORDER BY measured_at) AS time_rank, * EXCLUDE (id) FROM observations
