WITH extent AS (
    SELECT min(sepal_length) AS least_length, ceil(round(100 * (max(sepal_length) - least_length + 2), 6))::INT AS n_i,
           min(sepal_width) AS least_width, ceil(round(100 * (max(sepal_width) - least_width + 2), 6))::INT AS n_j
    FROM flowers WHERE isfinite(sepal_length) AND isfinite(sepal_width)
),
inputs AS (
    SELECT i::INT AS i, j::INT AS j, least_length - 1 + i / 100 AS sepal_length,
           least_width - 1 + j / 100 AS sepal_width
    FROM (SELECT *, unnest(range(n_j)) AS j FROM (SELECT *, unnest(range(n_i)) AS i FROM extent))
)
SELECT i, j, sepal_length, sepal_width, prediction, probability FROM ({{sepal_network_outputs}})
