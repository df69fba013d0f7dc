WITH per_class AS ({{digit_class_scores}})
SELECT * FROM per_class
UNION ALL
SELECT image_set, 'macro', sum(support)::BIGINT, avg(precision_score), avg(recall_score), avg(f1_score)
FROM per_class GROUP BY image_set
UNION ALL
SELECT image_set, 'weighted', sum(support)::BIGINT, weighted_avg(precision_score, support),
       weighted_avg(recall_score, support), weighted_avg(f1_score, support)
FROM per_class GROUP BY image_set
