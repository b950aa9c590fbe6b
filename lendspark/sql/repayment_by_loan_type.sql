SELECT l.LoanType, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(coalesce(sum(r.PaymentAmount), 0) AS DECIMAL(28,2)) AS amount,
       CAST(coalesce(sum(r.PrincipalComponent), 0) AS DECIMAL(28,2)) AS principal,
       CAST(coalesce(sum(r.InterestComponent), 0) AS DECIMAL(28,2)) AS interest,
       CAST(coalesce(sum(r.LateFee), 0) AS DECIMAL(28,2)) AS late_fee
FROM warehouse_repayment r LEFT JOIN warehouse_loan l ON l.LoanID = r.LoanID
GROUP BY l.LoanType
