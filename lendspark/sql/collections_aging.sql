WITH idx AS (
    SELECT LoanID, (PaymentDateKey // 10000) * 12 + (PaymentDateKey // 100) % 100 AS m FROM warehouse_repayment
), last AS (SELECT LoanID, max(m) AS last_m FROM idx GROUP BY LoanID),
   as_of AS (SELECT coalesce(max(m), 0) AS a FROM idx),
   aged AS (
    SELECT l.OutstandingPrincipal, (SELECT a FROM as_of) - p.last_m AS months
    FROM warehouse_loan l LEFT JOIN last p ON p.LoanID = l.LoanID
    WHERE l.Status = 'Delinquent')
SELECT CASE WHEN months IS NULL THEN 'none' WHEN months >= 13 THEN '13+' WHEN months >= 7 THEN '7-12'
            WHEN months >= 4 THEN '4-6' WHEN months >= 2 THEN '2-3' WHEN months >= 0 THEN '0-1' ELSE 'none' END
           AS months_since_payment,
       CAST(count(*) AS BIGINT) AS loan_count,
       CAST(coalesce(sum(OutstandingPrincipal), 0) AS DECIMAL(28,2)) AS outstanding
FROM aged GROUP BY 1
