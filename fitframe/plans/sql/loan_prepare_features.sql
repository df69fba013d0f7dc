WITH labelled AS (
    SELECT id, loan_status, row_number() OVER (PARTITION BY loan_status ORDER BY md5('42:' || id)) AS place
    FROM loan_applications WHERE loan_status IN (0, 1)
),
sizes AS (
    SELECT loan_status, count(*) AS n, sum(count(*)) OVER () AS everyone, (3 * everyone + 9) // 10 AS seats
    FROM labelled GROUP BY loan_status
),
quotas AS (
    SELECT loan_status, seats * n // everyone + (row_number() OVER (ORDER BY seats * n % everyone DESC, loan_status)
                                                 <= seats - sum(seats * n // everyone) OVER ())::INT AS quota
    FROM sizes
),
splits AS (
    SELECT id, CASE WHEN place IS NULL THEN 'test' WHEN place <= quota THEN 'val' ELSE 'train' END AS split
    FROM loan_applications LEFT JOIN (SELECT * FROM labelled JOIN quotas USING (loan_status)) USING (id)
),
numbers AS (SELECT * FROM ({{loan_number_cells}}) JOIN splits USING (id)),
categories AS (SELECT * FROM ({{loan_category_cells}}) JOIN splits USING (id)),
fitted AS (
    SELECT name, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END AS deviation
    FROM numbers WHERE split = 'train' GROUP BY name
)
SELECT id, name AS feature, split, coalesce((x - mean) / deviation, 0) AS feature_value
FROM numbers LEFT JOIN fitted USING (name)
UNION ALL
SELECT id, name || '=' || category, split, 1
FROM categories SEMI JOIN (SELECT name, category FROM categories WHERE split = 'train') USING (name, category)
