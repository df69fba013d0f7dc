WITH windows AS (SELECT *, coalesce(isfinite(bg_plus_1_00), false) AS labelled FROM glucose_windows),
cells AS (
    SELECT column_name, labelled, 'double' AS data_type, coalesce(isfinite(cell), false) AS present
    FROM windows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^(?:bg|insulin|carbs|hr|steps|cals)_')))
    UNION ALL
    SELECT column_name, labelled, 'string', cell IS NOT NULL
    FROM windows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^(?:id|p_num|time_of_day|activity_)')))
)
SELECT column_name, labelled, data_type, count(*) AS n_rows, count(*) FILTER (present) AS n_present,
       count(*) FILTER (NOT present) AS n_missing
FROM cells GROUP BY ALL
