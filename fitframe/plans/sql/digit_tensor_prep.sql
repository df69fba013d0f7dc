WITH judged AS (
    SELECT *, CASE WHEN len(pixels) IS DISTINCT FROM 784 THEN 'bad_shape'
                   WHEN list_count(pixels) < 784 OR list_min(pixels) < 0 OR list_max(pixels) > 255 THEN 'bad_pixel'
                   WHEN digit BETWEEN 0 AND 9 THEN 'ok' ELSE 'bad_label' END AS status
    FROM digit_images
),
tensors AS (
    SELECT image_id, list_avg(pixels) / 255 AS mean_value,
           list_sum(list_transform(pixels, lambda p, i: p * ((i - 1) // 28))) / 255 AS row_moment,
           list_sum(list_transform(pixels, lambda p, i: p * ((i - 1) % 28))) / 255 AS column_moment,
           repeat('0', digit) || '1' || repeat('0', 9 - digit) AS one_hot
    FROM judged WHERE status = 'ok'
)
SELECT image_id, image_set, status, mean_value, row_moment, column_moment, one_hot
FROM judged LEFT JOIN tensors USING (image_id)
