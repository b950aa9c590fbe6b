SELECT CAST(year(p.PaymentDate) AS INTEGER) AS Year, CAST(month(p.PaymentDate) AS INTEGER) AS Month,
       CAST(count(*) AS BIGINT) AS late_count, CAST(coalesce(sum(p.PaymentAmount), 0) AS DECIMAL(28,2)) AS amount
FROM latest_repayments p
WHERE p.PaymentDate BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
  AND NOT EXISTS (
      SELECT 1 FROM warehouse_repayment w
      WHERE w.LoanID = p.LoanID AND w.CustomerID = p.CustomerID
        AND w.PaymentDateKey = CAST(strftime(p.PaymentDate, '%Y%m%d') AS INTEGER)
        AND w.PaymentAmount IS NOT DISTINCT FROM p.PaymentAmount)
GROUP BY 1, 2
