WITH used AS (SELECT * FROM ({{scored_digits}}) WHERE digit BETWEEN 0 AND 9),
occurring AS (SELECT image_set, digit AS c FROM used UNION SELECT image_set, prediction FROM used)
SELECT t.image_set, t.c AS digit, p.c AS prediction, count(u.image_id) AS n_images
FROM occurring AS t JOIN occurring AS p USING (image_set)
LEFT JOIN used AS u ON u.image_set = t.image_set AND u.digit = t.c AND u.prediction = p.c
GROUP BY ALL
