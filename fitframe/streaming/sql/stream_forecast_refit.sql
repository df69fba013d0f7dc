WITH used AS (SELECT p_num, bg_0_00 AS x, bg_plus_1_00 AS y FROM glucose_windows WHERE isfinite(x) AND isfinite(y)),
lines AS (
    SELECT p_num, count(*) AS n_windows, if(count(*) >= 3 AND min(x) < max(x), regr_slope(y, x), NULL) AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM used GROUP BY p_num
)
SELECT p_num, n_windows, slope, intercept, avg((intercept + slope * x - y) ** 2) AS mse
FROM used JOIN lines USING (p_num) GROUP BY ALL
