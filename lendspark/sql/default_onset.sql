WITH days AS (SELECT DISTINCT LoanID, PaymentDateKey AS day FROM warehouse_repayment WHERE PaymentDateKey IS NOT NULL),
states AS (
  SELECT l.LoanKey, l.LoanID, l.LoanType, l.OriginationDateKey, d.day,
         l.DisbursedAmount - coalesce(sum(r.PrincipalComponent), 0) AS owed,
         count(*) FILTER (WHERE r.PaymentStatus = 'Missed') >= 1 OR count(*) FILTER (WHERE r.PaymentStatus = 'Late') >= 2 AS troubled
  FROM warehouse_loan l JOIN days d ON d.LoanID = l.LoanID
       JOIN warehouse_repayment r ON r.LoanID = l.LoanID AND r.PaymentDateKey <= d.day
  GROUP BY l.LoanKey, l.LoanID, l.LoanType, l.OriginationDateKey, l.DisbursedAmount, d.day),
firsts AS (SELECT LoanKey, LoanID, min(day) AS day FROM states WHERE troubled AND owed > 0 GROUP BY 1, 2)
SELECT s.LoanID, s.LoanType, CAST(strptime(CAST(s.day AS VARCHAR), '%Y%m%d') AS DATE) AS default_date,
       CAST((s.day // 10000 - s.OriginationDateKey // 10000) * 12 + s.day // 100 % 100 - s.OriginationDateKey // 100 % 100 AS INTEGER)
         AS months_to_default,
       CAST(s.owed AS DECIMAL(28,2)) AS outstanding,
       (SELECT CAST(strptime(CAST(min(e.day) AS VARCHAR), '%Y%m%d') AS DATE) FROM states e
        WHERE e.LoanKey = s.LoanKey AND e.LoanID = s.LoanID AND e.day > s.day AND NOT (e.troubled AND e.owed > 0)) AS end_date
FROM states s JOIN firsts f ON f.LoanKey = s.LoanKey AND f.LoanID = s.LoanID AND f.day = s.day
