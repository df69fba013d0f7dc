WITH cells AS (SELECT name, x FROM ({{loan_number_cells}}) WHERE x IS NOT NULL),
ranges AS (
    SELECT name, count(*) AS n, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
           (hi - lo) / 20 AS width
    FROM cells GROUP BY name
),
counts AS (
    SELECT name, least(floor(round(20 * (x - lo) / (hi - lo), 9)), 19)::INT AS bin, count(*) AS filled
    FROM cells JOIN ranges USING (name) GROUP BY ALL
)
SELECT name AS column_name, bin::INT AS bin, lo + bin * width AS lower_edge, lo + (bin + 1) * width AS upper_edge,
       coalesce(filled, 0) AS n_rows, n_rows / (n * width) AS density
FROM (SELECT * FROM ranges, range(20) AS bins(bin)) LEFT JOIN counts USING (name, bin)
