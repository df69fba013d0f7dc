WITH labelled AS (SELECT id, loan_status FROM loan_applications WHERE loan_status IN (0, 1)),
weights AS (
    SELECT loan_status, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS balanced,
           max(count(*)) OVER () / count(*) AS max_ratio
    FROM labelled GROUP BY loan_status
)
SELECT id, loan_status, balanced, max_ratio, sqrt(max_ratio) AS sqrt_ratio
FROM labelled JOIN weights USING (loan_status)
