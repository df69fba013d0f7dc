SELECT reading_id, count(*) AS n_copies, row_number() OVER (ORDER BY min(read_at) NULLS LAST, reading_id) - 1 AS row_no
FROM machine_readings GROUP BY reading_id
