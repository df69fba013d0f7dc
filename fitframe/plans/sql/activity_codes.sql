-- Each listed activity with its first 1-based position.
WITH lists AS (SELECT line_no, string_split(line_text, ',') AS names FROM activity_lines),
entries AS (
    SELECT 0 AS part, line_no, generate_subscripts(names, 1) AS place, unnest(names) AS activity FROM lists
    UNION ALL VALUES (1, 0, 1, 'CoreTraining'), (1, 0, 2, 'Cycling')
),
numbered AS (
    SELECT activity, row_number() OVER (ORDER BY part, line_no, place) AS code FROM entries WHERE activity <> ''
)
SELECT activity, min(code)::INT AS code FROM numbered GROUP BY activity
