WITH overall AS (
    SELECT image_set, count(*) AS n_images, avg((digit = prediction)::INT) AS accuracy,
           avg(-ln(greatest(probabilities[digit + 1], 1e-15))) AS log_loss
    FROM ({{scored_digits}}) WHERE digit BETWEEN 0 AND 9 GROUP BY image_set
),
means AS (SELECT image_set, avg(f1_score) AS macro_f1 FROM ({{digit_class_scores}}) GROUP BY image_set)
SELECT image_set, n_images, accuracy, macro_f1, accuracy AS micro_f1, log_loss FROM overall JOIN means USING (image_set)
