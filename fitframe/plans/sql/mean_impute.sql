WITH finite AS (
    SELECT cust_id, if(isfinite(COLUMNS(* EXCLUDE (cust_id))::DOUBLE), COLUMNS(* EXCLUDE (cust_id))::DOUBLE, NULL)
    FROM card_accounts
)
SELECT cust_id, coalesce(COLUMNS(* EXCLUDE (cust_id)), avg(COLUMNS(* EXCLUDE (cust_id))) OVER ()) FROM finite
