WITH checked AS (
    SELECT emp_id, dept, salary, list_filter([
        if(emp_id IS NULL, 'emp_id', NULL),
        if(isfinite(satisfaction_level), NULL, 'satisfaction_level'),
        if(isfinite(last_evaluation), NULL, 'last_evaluation'),
        if(projects IS NULL, 'projects', NULL),
        if(monthly_hours IS NULL, 'monthly_hours', NULL),
        if(tenure_years IS NULL, 'tenure_years', NULL),
        if(had_accident IS NULL, 'had_accident', NULL),
        if(promoted IS NULL, 'promoted', NULL),
        if(dept IS NULL, 'dept', NULL),
        if(salary IS NULL, 'salary', NULL)], lambda name: name IS NOT NULL) AS names
    FROM employee_surveys
)
SELECT emp_id, dept, salary, len(names)::INT AS n_missing, array_to_string(names, ',') AS missing_columns
FROM checked WHERE len(names) > 0
