WITH cells AS (
    SELECT image_set, c::INT AS c, digit = c AS positive, probabilities[c + 1] AS p
    FROM ({{scored_digits}}), range(10) AS digits(c) WHERE digit BETWEEN 0 AND 9
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY image_set, c ORDER BY p)
           + (count(*) OVER (PARTITION BY image_set, c, p) - 1) / 2 AS midrank
    FROM cells
),
areas AS (
    SELECT image_set, c AS digit, count(*) FILTER (positive) AS n_positive,
           count(*) FILTER (NOT positive) AS n_negative,
           (sum(midrank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative,
                      0) AS auc
    FROM ranked GROUP BY image_set, c HAVING n_positive > 0
)
SELECT *, avg(auc) OVER (PARTITION BY image_set) AS macro_auc FROM areas
