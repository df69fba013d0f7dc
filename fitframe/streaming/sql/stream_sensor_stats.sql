SELECT machine_id, read_at::DATE AS reading_date, count(*) AS n_readings, count(*) - count(temperature) AS n_missing,
       avg(temperature) AS mean_temperature, stddev_samp(temperature) AS std_temperature,
       avg(failed) FILTER (failed IN (0, 1)) AS failure_share
FROM (SELECT DISTINCT * FROM machine_readings) WHERE read_at IS NOT NULL GROUP BY ALL
