SELECT l.LoanID, l.CustomerID, c.FirstName, c.LastName, c.Email, c.Phone, l.OutstandingPrincipal,
       CAST(coalesce(p.LateCount, 0) AS BIGINT) AS LateCount, CAST(coalesce(p.MissedCount, 0) AS BIGINT) AS MissedCount,
       strptime(CAST(p.last_key AS VARCHAR), '%Y%m%d')::DATE AS last_payment_date
FROM warehouse_loan l
LEFT JOIN (
    SELECT LoanID, count(*) FILTER (WHERE PaymentStatus = 'Late') AS LateCount,
           count(*) FILTER (WHERE PaymentStatus = 'Missed') AS MissedCount, max(PaymentDateKey) AS last_key
    FROM warehouse_repayment GROUP BY LoanID
) p ON p.LoanID = l.LoanID
LEFT JOIN warehouse_customer c ON c.CustomerID = l.CustomerID
WHERE l.Status = 'Delinquent'
