WITH complete AS (SELECT * FROM card_accounts WHERE isfinite(COLUMNS(* EXCLUDE (cust_id))::DOUBLE)),
cells AS (
    SELECT cust_id, term, (x - avg(x) OVER own) / if(min(x) OVER own < max(x) OVER own, stddev_pop(x) OVER own, 1) AS z
    FROM complete UNPIVOT (x FOR term IN (COLUMNS(* EXCLUDE (cust_id, purchases))))
    WINDOW own AS (PARTITION BY term)
),
residuals AS (SELECT cust_id, 0.1 + sum(if(term = 'payments', -z, 0.1 * z)) AS residual FROM cells GROUP BY cust_id),
plain AS (
    SELECT if(term = 'payments', 'intercept', term) AS name, avg(residual ** 2) / 2 AS cost,
           avg(residual * if(term = 'payments', 1, z)) AS slope
    FROM cells JOIN residuals USING (cust_id) GROUP BY term
),
penalties(penalty, added_cost, added_slope) AS (
    VALUES ('none', 0, 0), ('ridge', 0.01 * 10 * 0.1 * 0.1, 0.01 * 2 * 0.1), ('lasso', 0.01 * 10 * 0.1, 0.01)
)
SELECT penalty, name AS term, cost + added_cost AS total_cost,
       slope + if(name = 'intercept', 0, added_slope) AS gradient
FROM plain, penalties
