SELECT 'loan_dropped' AS kind, LoanID, CustomerID, OriginationDate AS RecordDate, CAST(NULL AS DECIMAL(18,2)) AS PaymentAmount
FROM dated_loan_rows WHERE OriginationDate IS NULL OR OriginationDate NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
UNION ALL
SELECT 'disbursement_key_null', LoanID, CustomerID, DisbursementDate, NULL
FROM dated_loan_rows WHERE OriginationDate BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
  AND DisbursementDate IS NOT NULL AND DisbursementDate NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
UNION ALL
SELECT 'maturity_key_null', LoanID, CustomerID, MaturityDate, NULL
FROM dated_loan_rows WHERE OriginationDate BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
  AND MaturityDate IS NOT NULL AND MaturityDate NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
UNION ALL
SELECT 'payment_dropped', LoanID, CustomerID, PaymentDate, PaymentAmount
FROM latest_repayments WHERE PaymentDate NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
