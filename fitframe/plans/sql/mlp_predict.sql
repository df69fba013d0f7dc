WITH inputs AS (SELECT * FROM flowers WHERE isfinite(sepal_length) AND isfinite(sepal_width))
SELECT row_id, probabilities[1] AS p_alborina, probabilities[2] AS p_meravel, probabilities[3] AS p_zanthera, prediction
FROM flowers LEFT JOIN ({{sepal_network_outputs}}) USING (row_id)
