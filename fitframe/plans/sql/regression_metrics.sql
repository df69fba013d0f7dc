SELECT p_num, count(*) AS n_rows, avg((bg_0_00 - bg_plus_1_00) ** 2) AS mse, sqrt(mse) AS rmse,
       avg(abs(bg_0_00 - bg_plus_1_00)) AS mae,
       CASE WHEN min(bg_plus_1_00) < max(bg_plus_1_00) THEN 1 - mse / var_pop(bg_plus_1_00) END AS r2
FROM glucose_windows WHERE isfinite(bg_0_00) AND isfinite(bg_plus_1_00) GROUP BY p_num
