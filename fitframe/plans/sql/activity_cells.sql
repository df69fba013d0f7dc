-- One row per window and activity column.
SELECT id, p_num, 60 * split_part(name, '_', 2)::INT + split_part(name, '_', 3)::INT AS minutes_before, activity
FROM glucose_windows UNPIVOT INCLUDE NULLS (activity FOR name IN (COLUMNS('^activity_')))
