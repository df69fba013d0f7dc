-- Each raw line with its unquoted fields, which are null if its quoting is broken.
SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+') THEN list_transform(
              regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
              lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)) END AS fields
FROM tumor_csv_lines
