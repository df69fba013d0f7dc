-- One row per application and categorical feature.
SELECT id, loan_status, name, category
FROM loan_applications UNPIVOT INCLUDE NULLS (category FOR name IN (home, intent, grade, prior_default))
