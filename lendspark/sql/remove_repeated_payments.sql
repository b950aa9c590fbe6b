WITH marked AS (
  SELECT *, row_number() OVER (PARTITION BY LoanID, CustomerID, PaymentDateKey, PaymentAmount ORDER BY RepaymentKey DESC) > 1 AS extra
  FROM warehouse_repayment),
totals AS (
  SELECT LoanID, count(*) FILTER (WHERE extra) AS removed, coalesce(sum(PrincipalComponent) FILTER (WHERE extra), 0) AS removed_principal,
         coalesce(sum(PrincipalComponent), 0) AS old_p, coalesce(sum(PrincipalComponent) FILTER (WHERE NOT extra), 0) AS new_p,
         count(*) FILTER (WHERE PaymentStatus = 'Missed') >= 1 OR count(*) FILTER (WHERE PaymentStatus = 'Late') >= 2 AS old_trouble,
         count(*) FILTER (WHERE PaymentStatus = 'Missed' AND NOT extra) >= 1
           OR count(*) FILTER (WHERE PaymentStatus = 'Late' AND NOT extra) >= 2 AS new_trouble
  FROM marked GROUP BY LoanID HAVING count(*) FILTER (WHERE extra) > 0)
SELECT t.LoanID, CAST(t.removed AS BIGINT) AS removed_payments, CAST(t.removed_principal AS DECIMAL(28,2)) AS removed_principal,
       CAST(CASE WHEN d IS NULL THEN l.OutstandingPrincipal ELSE greatest(d - old_p, 0) END AS DECIMAL(18,2)) AS old_outstanding,
       CAST(CASE WHEN d IS NULL THEN l.OutstandingPrincipal ELSE greatest(d - new_p, 0) END AS DECIMAL(18,2)) AS new_outstanding,
       CASE WHEN d IS NULL THEN l.Status WHEN old_p >= d AND old_p > 0 THEN 'Closed'
            WHEN old_trouble AND d > old_p THEN 'Delinquent' ELSE 'Active' END AS old_status,
       CASE WHEN d IS NULL THEN l.Status WHEN new_p >= d AND new_p > 0 THEN 'Closed'
            WHEN new_trouble AND d > new_p THEN 'Delinquent' ELSE 'Active' END AS new_status,
       CASE WHEN l.LoanID IS NOT NULL THEN CAST(coalesce(old_trouble AND d > old_p, false) AS INTEGER) END AS old_default_flag,
       CASE WHEN l.LoanID IS NOT NULL THEN CAST(coalesce(new_trouble AND d > new_p, false) AS INTEGER) END AS new_default_flag
FROM totals t LEFT JOIN (SELECT *, DisbursedAmount AS d FROM warehouse_loan) l ON l.LoanID = t.LoanID
