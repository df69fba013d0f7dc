-- The sound images with the stored linear classifier's probabilities and prediction.
WITH classes AS (
    SELECT c, w.weights[784 * c + 1 : 784 * c + 784] AS weights, b.weights[c + 1] AS bias
    FROM network_weights AS w, network_weights AS b, range(10) AS digits(c)
    WHERE w.tensor_name = 'digit_linear.w' AND b.tensor_name = 'digit_linear.b'
),
sound AS MATERIALIZED (
    SELECT image_id, image_set, digit, list_transform(pixels, lambda p: p / 255) AS x FROM digit_images
    WHERE len(pixels) = 784 AND list_count(pixels) = 784 AND list_min(pixels) >= 0 AND list_max(pixels) <= 255
),
scored AS (
    SELECT image_id, image_set, digit, list(list_dot_product(x, weights) + bias ORDER BY c) AS scores
    FROM sound, classes GROUP BY ALL
),
weighed AS (SELECT *, list_transform(scores, lambda s: exp(s - list_max(scores))) AS masses FROM scored)
SELECT image_id, image_set, digit, (list_position(scores, list_max(scores)) - 1)::INT AS prediction,
       list_transform(masses, lambda m: m / list_sum(masses)) AS probabilities
FROM weighed
