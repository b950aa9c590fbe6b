SELECT LoanID, CustomerID,
       CAST(strftime(OriginationDate, '%Y%m%d') AS INTEGER) AS OriginationDateKey,
       CASE WHEN DisbursementDate BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
            THEN CAST(strftime(DisbursementDate, '%Y%m%d') AS INTEGER) END AS DisbursementDateKey,
       CASE WHEN MaturityDate BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
            THEN CAST(strftime(MaturityDate, '%Y%m%d') AS INTEGER) END AS MaturityDateKey,
       ApprovedAmount, DisbursedAmount, InterestRate, LoanTermMonths, LoanType, Channel, Status
FROM dated_loan_rows
WHERE OriginationDate BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
