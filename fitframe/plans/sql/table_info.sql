WITH cells AS (
    SELECT column_name, cell IS NOT NULL AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * REPLACE (if(isfinite(age), age, NULL) AS age, if(isfinite(fare), fare, NULL) AS fare) FROM passengers))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
types AS (
    SELECT column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE passengers)
)
SELECT column_name, data_type, count(*) AS n_rows, count(*) FILTER (present) AS n_present,
       count(*) FILTER (NOT present) AS n_missing
FROM cells JOIN types USING (column_name) GROUP BY ALL
