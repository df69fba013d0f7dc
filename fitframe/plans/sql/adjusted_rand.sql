WITH partners AS (
    SELECT image_set, count(*) OVER (PARTITION BY image_set, digit) - 1 AS by_digit,
           count(*) OVER (PARTITION BY image_set, prediction) - 1 AS by_prediction,
           count(*) OVER (PARTITION BY image_set, digit, prediction) - 1 AS by_both
    FROM ({{scored_digits}}) WHERE digit BETWEEN 0 AND 9
),
pairs AS (
    SELECT image_set, count(*) AS n_images, sum(by_digit) / 2 AS a, sum(by_prediction) / 2 AS b, sum(by_both) / 2 AS s,
           a * b / nullif(n_images * (n_images - 1) / 2, 0) AS chance
    FROM partners GROUP BY image_set
)
SELECT image_set, n_images, coalesce((s - chance) / nullif((a + b) / 2 - chance, 0), 1) AS adjusted_rand FROM pairs
