WITH feeds AS (
    SELECT 'customer' AS feed, CAST(CustomerID AS VARCHAR) AS k, md5(CAST(staged_customers AS VARCHAR)) AS r FROM staged_customers
    UNION ALL SELECT 'origination', LoanID, md5(CAST(staged_originations AS VARCHAR)) FROM staged_originations
    UNION ALL SELECT 'disbursement', LoanID, md5(CAST(staged_disbursements AS VARCHAR)) FROM staged_disbursements
    UNION ALL SELECT 'repayment', CAST((LoanID, CustomerID, PaymentDate, PaymentAmount) AS VARCHAR),
              md5(CAST(staged_repayments AS VARCHAR))
    FROM staged_repayments WHERE LoanID IS NOT NULL AND CustomerID IS NOT NULL AND PaymentDate IS NOT NULL
), per_key AS (
    SELECT feed, k, count(*) AS n, count(DISTINCT r) AS d FROM feeds GROUP BY feed, k
)
SELECT feed, CAST(sum(n) AS BIGINT) AS staged_rows, CAST(count(*) AS BIGINT) AS kept_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS discarded_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS multi_version_keys,
       CAST(sum(n - d) AS BIGINT) AS exact_repeat_rows
FROM per_key GROUP BY feed
