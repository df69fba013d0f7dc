SELECT id, signal, minutes_before, p_num, x AS numeric_value, NULL::VARCHAR AS text_value
FROM ({{numeric_signal_cells}}) WHERE signal IN ('bg', 'carbs') AND x IS NOT NULL
UNION ALL
SELECT id, 'activity', minutes_before, p_num, NULL, activity FROM ({{activity_cells}}) WHERE activity IS NOT NULL
