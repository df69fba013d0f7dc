WITH compared AS (SELECT * FROM loan_applications)
SELECT id_a AS id, (row_number() OVER (PARTITION BY id_a ORDER BY round(distance, 12), id_b))::INT AS neighbor_rank,
       id_b AS neighbor_id, distance
FROM ({{gower_distances}}) WHERE distance IS NOT NULL QUALIFY neighbor_rank <= 10
