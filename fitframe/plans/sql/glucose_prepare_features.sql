WITH splits AS (
    SELECT id, CASE WHEN NOT labelled THEN 'test'
                    WHEN row_number() OVER (PARTITION BY labelled ORDER BY md5('42:' || id))
                         <= (3 * count(*) OVER (PARTITION BY labelled) + 9) // 10 THEN 'val'
                    ELSE 'train' END AS split
    FROM (SELECT id, coalesce(isfinite(bg_plus_1_00), false) AS labelled FROM glucose_windows)
),
cells AS (SELECT * FROM ({{numeric_signal_cells}}) JOIN splits USING (id)),
fitted AS (
    SELECT name, avg(x) AS mean,
           CASE WHEN min(x) < max(x) THEN sqrt(var_pop(x) * count(x) / count(*)) ELSE 1 END AS deviation
    FROM cells WHERE split = 'train' GROUP BY name
),
scaled AS (
    SELECT id, minutes_before, split, signal, coalesce((x - mean) / deviation, 0) AS z
    FROM cells JOIN fitted USING (name)
),
wide AS (SELECT * FROM scaled PIVOT (max(z) FOR signal IN ('bg', 'insulin', 'carbs', 'hr', 'steps', 'cals')))
SELECT wide.*, CASE WHEN named.activity IS NULL THEN 0 ELSE coalesce(codes.code, -1) END AS activity
FROM wide JOIN ({{activity_cells}}) AS named USING (id, minutes_before)
LEFT JOIN ({{activity_codes}}) AS codes ON codes.activity = named.activity
