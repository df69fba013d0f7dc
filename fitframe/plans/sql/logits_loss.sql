WITH checked AS (
    SELECT label, embedding::DOUBLE[] AS logits,
           label BETWEEN 0 AND len(embedding) - 1
           AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding) AS is_valid
    FROM embeddings
), losses AS (
    SELECT label, CASE WHEN is_valid THEN
               ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))
               + (list_max(logits) - logits[label + 1])
           END AS loss
    FROM checked
)
SELECT if(grouping(label) = 1, 'all', label::VARCHAR) AS target, count(loss) AS n_targets,
       count(*) - count(loss) AS n_skipped, avg(loss) AS loss
FROM losses GROUP BY ROLLUP (label) HAVING grouping(label) = 1 OR label IS NOT NULL
