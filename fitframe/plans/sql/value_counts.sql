SELECT name AS column_name, category, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY name) AS share,
       (row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, category))::INT AS value_rank
FROM ({{loan_category_cells}}) WHERE category IS NOT NULL GROUP BY name, category
