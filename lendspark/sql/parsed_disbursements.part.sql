SELECT *,
       CASE WHEN regexp_full_match(t_id, '-?[0-9]+') THEN TRY_CAST(t_id AS BIGINT) END AS p_id,
       CASE WHEN regexp_full_match(t_cust, '-?[0-9]+') THEN TRY_CAST(t_cust AS BIGINT) END AS p_cust,
       CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_date AS DATE) END AS p_date,
       CASE WHEN regexp_full_match(t_amount, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t_amount AS DECIMAL(18,2)) END AS p_amount,
       CASE WHEN regexp_full_match(t_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(t_created, '%Y-%m-%d %H:%M:%S') END AS p_created
FROM (
    SELECT *,
           regexp_replace(DisbursementID, '^\s+|\s+$', '', 'g') AS t_id,
           regexp_replace(CustomerID, '^\s+|\s+$', '', 'g') AS t_cust,
           regexp_replace(DisbursementDate, '^\s+|\s+$', '', 'g') AS t_date,
           regexp_replace(DisbursedAmount, '^\s+|\s+$', '', 'g') AS t_amount,
           regexp_replace(CreatedDate, '^\s+|\s+$', '', 'g') AS t_created
    FROM disbursement_file
)
