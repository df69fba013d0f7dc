SELECT species, feature, count(x) AS n_present, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, max(x) AS max_value
FROM ({{flower_cells}}) GROUP BY species, feature
