SELECT 'disbursement' AS feed, LoanID, CAST(count(*) AS BIGINT) AS record_count,
       CAST(coalesce(sum(DisbursedAmount), 0) AS DECIMAL(28,2)) AS amount
FROM latest_disbursements d
WHERE LoanID NOT IN (SELECT LoanID FROM latest_originations) AND LoanID NOT IN (SELECT LoanID FROM warehouse_loan)
GROUP BY LoanID
UNION ALL
SELECT 'repayment', LoanID, CAST(count(*) AS BIGINT), CAST(coalesce(sum(PaymentAmount), 0) AS DECIMAL(28,2))
FROM keyed_payments
WHERE LoanID NOT IN (SELECT LoanID FROM warehouse_loan) AND LoanID NOT IN (SELECT LoanID FROM keyed_loans)
GROUP BY LoanID
