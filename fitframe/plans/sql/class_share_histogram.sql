WITH cells AS (
    SELECT feature, survived, x FROM passengers UNPIVOT (x FOR feature IN (pclass, age, sibsp, parch, fare))
    WHERE survived IN (0, 1) AND isfinite(x)
),
ranges AS (
    SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY feature
),
binned AS (
    SELECT feature, survived AS own, least(floor(round(20 * (x - lo) / (hi - lo), 9)), 19)::INT AS bin
    FROM cells JOIN ranges USING (feature)
)
SELECT feature, bin, survived, count(*) FILTER (own = survived) AS n_rows, n_rows / count(*) AS share
FROM binned, (VALUES (0), (1)) AS classes(survived) GROUP BY feature, bin, survived
