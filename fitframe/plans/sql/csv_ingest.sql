WITH judged AS (
    SELECT line_id, fields,
           CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN len(fields) IS DISTINCT FROM 16 THEN 'malformed'
                WHEN NOT list_bool_and(list_transform([1, 10, 13, 14, 15],
                           lambda i: regexp_full_match(fields[i], '[0-9]{0,9}')))
                    THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM ({{split_lines}}) WHERE line_no <> 0
),
kept AS (
    SELECT line_id, status, if(status = 'ok', list_transform(fields, lambda x: nullif(x, '')), NULL) AS f FROM judged
)
SELECT line_id, status, f[1]::INT AS age, f[2] AS race, f[3] AS marital_status, f[4] AS t_stage, f[5] AS n_stage,
       f[6] AS sixth_stage, f[7] AS differentiate, f[8] AS grade, f[9] AS a_stage, f[10]::INT AS tumor_size,
       f[11] AS estrogen_status, f[12] AS progesterone_status, f[13]::INT AS nodes_examined,
       f[14]::INT AS nodes_positive, f[15]::INT AS survival_months, f[16] AS vital_status
FROM kept
