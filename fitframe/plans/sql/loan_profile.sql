WITH numbers AS (
    SELECT * FROM ({{loan_number_cells}})
    UNION ALL SELECT id, loan_status, 'loan_status', loan_status FROM loan_applications
)
SELECT name AS column_name, 'numeric' AS column_role, count(x) AS n_present, count(*) - count(x) AS n_missing,
       count(DISTINCT x) AS n_distinct, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM numbers WHERE loan_status IN (0, 1) GROUP BY name
UNION ALL
SELECT name, 'categorical', count(category), count(*) - count(category), count(DISTINCT category),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM ({{loan_category_cells}}) WHERE loan_status IN (0, 1) GROUP BY name
