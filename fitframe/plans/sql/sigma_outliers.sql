SELECT row_id, feature, species, x AS measurement, (x - mean_value) / std_value AS z_score
FROM ({{flower_cells}}) JOIN ({{group_stats}}) USING (species, feature)
WHERE min_value < max_value AND abs(x - mean_value) > 3 * std_value
