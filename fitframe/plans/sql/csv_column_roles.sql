WITH lines AS ({{split_lines}}),
first_lines AS (
    SELECT * FROM lines WHERE line_no = 0 QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1
),
names AS (
    SELECT file_name, line_text AS header, len(fields) AS width, generate_subscripts(fields, 1)::INT AS field_no,
           unnest(fields) AS column_name
    FROM first_lines WHERE line_text <> ''
),
cells AS (
    SELECT n.file_name, field_no, column_name, l.fields[field_no] AS cell
    FROM names AS n
    LEFT JOIN lines AS l ON l.file_name = n.file_name AND len(l.fields) = width AND l.line_text <> header
)
SELECT file_name, field_no, column_name, count(*) FILTER (cell <> '') AS n_present,
       count(*) FILTER (regexp_full_match(cell, '-?[0-9]{1,18}(\.[0-9]+)?')) AS n_numeric,
       CASE WHEN n_present <> n_numeric OR n_present = 0 THEN 'string'
            WHEN bool_or(contains(cell, '.')) THEN 'double' ELSE 'bigint' END AS data_type,
       if(data_type = 'string', 'categorical', 'numeric') AS column_role
FROM cells GROUP BY file_name, field_no, column_name
