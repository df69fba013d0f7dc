WITH shuffled AS (
    SELECT epoch, image_id, row_number() OVER (PARTITION BY epoch ORDER BY md5(epoch || ':' || image_id)) - 1 AS row_no,
           count(*) OVER (PARTITION BY epoch) AS n
    FROM digit_images, (VALUES (0), (1), (2)) AS epochs(epoch) WHERE image_set = 'train'
)
SELECT epoch, image_id, row_no, least(row_no // 128, greatest(n // 128, 1) - 1) AS batch_by_size,
       if(n < 10, 9, least(row_no // (n // 10), 9))::INT AS batch_by_count
FROM shuffled
