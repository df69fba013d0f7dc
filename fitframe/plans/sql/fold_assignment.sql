SELECT id, loan_status,
       ((row_number() OVER (PARTITION BY loan_status ORDER BY md5('fold:' || id)) - 1) % 5)::INT AS stratified_fold,
       (ntile(10) OVER (ORDER BY md5('fold:' || id)) - 1)::INT AS plain_fold
FROM loan_applications WHERE loan_status IN (0, 1)
