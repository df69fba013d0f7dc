-- One row per flower with a species and measurement; x is null where the cell is missing.
SELECT row_id, species, feature, CASE WHEN isfinite(cell) THEN cell END AS x
FROM flowers UNPIVOT INCLUDE NULLS (cell FOR feature IN (sepal_length, sepal_width, petal_length, petal_width))
WHERE species IS NOT NULL
