SELECT LoanID,
       CAST(sum(PaymentAmount) AS DECIMAL(28,2)) AS TotalPaidAmount,
       CAST(sum(PrincipalComponent) AS DECIMAL(28,2)) AS TotalPrincipalPaid,
       CAST(sum(InterestComponent) AS DECIMAL(28,2)) AS TotalInterestPaid,
       CAST(sum(LateFee) AS DECIMAL(28,2)) AS TotalLateFee,
       CAST(count(*) FILTER (WHERE PaymentStatus = 'Late') AS BIGINT) AS LateCount,
       CAST(count(*) FILTER (WHERE PaymentStatus = 'Missed') AS BIGINT) AS MissedCount
FROM warehouse_repayment GROUP BY LoanID
