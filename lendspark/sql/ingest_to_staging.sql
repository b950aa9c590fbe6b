SELECT table_name, staged_rows, CAST(total - staged_rows AS BIGINT) AS rejected_rows FROM (
    SELECT 'customer' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM staged_customers) AS staged_rows,
           (SELECT count(*) FROM customer_source) AS total
    UNION ALL SELECT 'origination', (SELECT CAST(count(*) AS BIGINT) FROM staged_originations),
           (SELECT count(*) FROM origination_source)
    UNION ALL SELECT 'disbursement', (SELECT CAST(count(*) AS BIGINT) FROM staged_disbursements),
           (SELECT count(*) FROM disbursement_file)
    UNION ALL SELECT 'repayment', (SELECT CAST(count(*) AS BIGINT) FROM staged_repayments),
           (SELECT count(*) FROM repayment_file)
)
