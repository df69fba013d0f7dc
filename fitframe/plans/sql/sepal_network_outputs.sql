-- The rows of the table "inputs" with the stored sepal network's probabilities and prediction.
WITH network AS (
    SELECT any_value(weights) FILTER (tensor_name = 'flower_mlp.w1') AS w1,
           any_value(weights) FILTER (tensor_name = 'flower_mlp.b1') AS b1,
           any_value(weights) FILTER (tensor_name = 'flower_mlp.w2') AS w2,
           any_value(weights) FILTER (tensor_name = 'flower_mlp.b2') AS b2
    FROM network_weights
),
activated AS (
    SELECT *, list_transform(range(5),
               lambda u: greatest(0, w1[2 * u + 1] * sepal_length + w1[2 * u + 2] * sepal_width + b1[u + 1])) AS hidden
    FROM inputs, network
),
scored AS (
    SELECT *, list_transform(range(3),
               lambda c: list_dot_product(w2[5 * c + 1 : 5 * c + 5], hidden) + b2[c + 1]) AS scores
    FROM activated
),
weighed AS (SELECT *, list_transform(scores, lambda s: exp(s - list_max(scores))) AS masses FROM scored)
SELECT *, list_transform(masses, lambda m: m / list_sum(masses)) AS probabilities, 1 / list_sum(masses) AS probability,
       ['alborina', 'meravel', 'zanthera'][list_position(scores, list_max(scores))] AS prediction
FROM weighed
