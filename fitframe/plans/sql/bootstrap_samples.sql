WITH numbered AS (
    SELECT id, loan_status, row_number() OVER (ORDER BY id) - 1 AS place, count(*) OVER () AS n
    FROM loan_applications WHERE loan_status IN (0, 1)
), draws AS (
    SELECT tree::INT AS tree, ('0x' || substr(md5('42:' || tree || ':' || place), 1, 13))::BIGINT % n AS taken
    FROM numbered, range(100) AS trees(tree)
), counted AS (
    SELECT tree, id, loan_status, n, count(*) AS n_draws FROM draws JOIN numbered ON taken = place GROUP BY ALL
)
SELECT tree, id, loan_status, n_draws,
       n / (count(DISTINCT loan_status) OVER (PARTITION BY tree)
            * sum(n_draws) OVER (PARTITION BY tree, loan_status)) AS class_weight,
       n_draws * class_weight AS weight
FROM counted
