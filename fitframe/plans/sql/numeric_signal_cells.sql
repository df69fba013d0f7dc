-- One row per window and numeric signal column; x is null where the cell is missing.
SELECT id, p_num, name, split_part(name, '_', 1) AS signal,
       60 * split_part(name, '_', 2)::INT + split_part(name, '_', 3)::INT AS minutes_before,
       CASE WHEN isfinite(cell) THEN cell END AS x
FROM glucose_windows
UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^(?:bg|insulin|carbs|hr|steps|cals)_\d_\d\d$')))
