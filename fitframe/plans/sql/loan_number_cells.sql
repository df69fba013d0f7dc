-- One row per application and numeric feature; x is null where the cell is missing.
SELECT id, loan_status, name, CASE WHEN isfinite(cell) THEN cell END AS x
FROM loan_applications
UNPIVOT INCLUDE NULLS (cell FOR name IN (age, income, years_employed, amount, interest_rate, income_share,
           history_years))
