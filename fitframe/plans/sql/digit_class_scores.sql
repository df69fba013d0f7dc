-- Support, precision, recall and F1 of each digit that occurs in an image set.
WITH margins AS (
    SELECT *, sum(n_images) OVER (PARTITION BY image_set, digit) AS support,
           sum(n_images) OVER (PARTITION BY image_set, prediction) AS predicted
    FROM ({{confusion_matrix}}) QUALIFY digit = prediction
)
SELECT image_set, digit::VARCHAR AS class_name, support::BIGINT AS support,
       if(predicted = 0, 0, n_images / predicted) AS precision_score,
       if(support = 0, 0, n_images / support) AS recall_score, 2 * n_images / (support + predicted) AS f1_score
FROM margins
