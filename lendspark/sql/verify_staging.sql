SELECT table_name, row_count, row_count = 0 AS is_empty FROM (
    SELECT 'customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM staged_customers
    UNION ALL SELECT 'origination', CAST(count(*) AS BIGINT) FROM staged_originations
    UNION ALL SELECT 'disbursement', CAST(count(*) AS BIGINT) FROM staged_disbursements
    UNION ALL SELECT 'repayment', CAST(count(*) AS BIGINT) FROM staged_repayments
)
