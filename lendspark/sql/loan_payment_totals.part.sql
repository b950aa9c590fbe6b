SELECT LoanID, sum(PaymentAmount) AS paid, sum(PrincipalComponent) AS principal,
       count(*) FILTER (WHERE PaymentStatus = 'Late') AS late_n,
       count(*) FILTER (WHERE PaymentStatus = 'Missed') AS missed_n
FROM warehouse_repayment GROUP BY LoanID
