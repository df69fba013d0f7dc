WITH logits AS (
    SELECT (i - 1) // 256 AS a, (i - 1) % 256 AS b, score
    FROM (SELECT generate_subscripts(weights, 1) AS i, unnest(weights) AS score FROM network_weights
          WHERE tensor_name = 'char_bigram.logits')
),
losses AS (SELECT a, b, ln(sum(exp(score)) OVER (PARTITION BY a)) - score AS loss FROM logits),
pairs AS (
    SELECT split, least(code_point, 255) AS a,
           lead(least(code_point, 255)) OVER (PARTITION BY doc_id, split ORDER BY place) AS b
    FROM ({{corpus_tokens}})
)
SELECT split, count(*) AS n_targets, avg(loss) AS loss FROM pairs JOIN losses USING (a, b) GROUP BY split
