WITH inputs AS (SELECT * FROM flowers WHERE isfinite(sepal_length) AND isfinite(sepal_width))
SELECT row_id, sepal_length, sepal_width, species, prediction, probability, count(*) OVER () AS n_wrong
FROM ({{sepal_network_outputs}}) WHERE species <> prediction
