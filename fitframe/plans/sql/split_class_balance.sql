WITH sizes AS (
    SELECT species, count(*) AS n, sum(count(*)) OVER () AS everyone, (everyone + 4) // 5 AS seats
    FROM flowers WHERE species IS NOT NULL GROUP BY species
),
tests AS (
    SELECT *, seats * n // everyone + (row_number() OVER (ORDER BY seats * n % everyone DESC, species)
                                       <= seats - sum(seats * n // everyone) OVER ())::INT AS test
    FROM sizes
),
rests AS (SELECT species, test, n - test AS m, everyone - seats AS rest, (rest + 3) // 4 AS places FROM tests),
vals AS (
    SELECT *, places * m // rest + (row_number() OVER (ORDER BY places * m % rest DESC, species)
                                    <= places - sum(places * m // rest) OVER ())::INT AS val
    FROM rests
)
SELECT split, species, size::BIGINT AS n_rows, size / sum(size) OVER (PARTITION BY split) AS share
FROM (SELECT species, test, val, m - val AS train FROM vals) UNPIVOT (size FOR split IN (test, val, train))
WHERE size > 0
