WITH cells AS (
    SELECT vec_id, generate_subscripts(embedding, 1)::INT - 1 AS unit, unnest(embedding)::DOUBLE AS x FROM embeddings
),
sound AS (
    SELECT *, max(x) OVER own AS top FROM cells WINDOW own AS (PARTITION BY vec_id)
    QUALIFY bool_and(coalesce(isfinite(x), false)) OVER own
)
SELECT vec_id, unit, x AS linear, greatest(0, x) AS relu, 1 / (1 + exp(-x)) AS sigmoid, tanh(x) AS tanh,
       exp(x - top) / sum(exp(x - top)) OVER own AS softmax, unit = min(unit) FILTER (x = top) OVER own AS is_top
FROM sound WINDOW own AS (PARTITION BY vec_id)
