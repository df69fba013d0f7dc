WITH codes AS ({{activity_codes}}),
cells AS ({{activity_cells}}),
used AS (
    SELECT activity, count(*) AS n_cells, count(DISTINCT id) AS n_windows
    FROM cells WHERE activity IS NOT NULL GROUP BY activity
)
SELECT activity, coalesce(code, -1) AS code, coalesce(n_cells, 0) AS n_cells, coalesce(n_windows, 0) AS n_windows
FROM codes FULL JOIN used USING (activity)
