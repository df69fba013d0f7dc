WITH compared AS (SELECT * FROM loan_applications WHERE loan_status IN (0, 1) ORDER BY md5('sample:' || id) LIMIT 2000)
SELECT * FROM ({{gower_distances}}) WHERE id_a < id_b
