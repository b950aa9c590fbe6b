WITH months AS (
    SELECT y.range AS Year, m.range AS Month, y.range * 10000 + m.range * 100 + 31 AS until FROM range(2020, 2026) y, range(1, 13) m
), loans AS (
    SELECT Year, Month, until, LoanKey, LoanID, CASE WHEN DisbursementDateKey <= until THEN DisbursedAmount END AS D
    FROM months JOIN warehouse_loan ON OriginationDateKey <= until
), paid AS (
    SELECT until, LoanID, coalesce(sum(PrincipalComponent), 0) AS P, count(*) FILTER (WHERE PaymentStatus = 'Late') AS late_n,
           count(*) FILTER (WHERE PaymentStatus = 'Missed') AS missed_n
    FROM months JOIN warehouse_repayment ON PaymentDateKey <= until GROUP BY until, LoanID
), states AS (
    SELECT Year, Month, greatest(D - coalesce(P, 0), 0) AS owed, D, CASE
        WHEN D IS NULL THEN 'none' WHEN coalesce(P, 0) >= D AND coalesce(P, 0) > 0 THEN 'Closed'
        WHEN (missed_n >= 1 OR late_n >= 2) AND D > coalesce(P, 0) THEN 'Delinquent' ELSE 'Active' END AS status
    FROM loans LEFT JOIN paid USING (until, LoanID)
)
SELECT CAST(Year AS INTEGER) AS Year, CAST(Month AS INTEGER) AS Month, count(*) AS loan_count,
       count(*) FILTER (WHERE status = 'none') AS undisbursed_count, count(*) FILTER (WHERE status = 'Active') AS active_count,
       count(*) FILTER (WHERE status = 'Delinquent') AS delinquent_count, count(*) FILTER (WHERE status = 'Closed') AS closed_count,
       CAST(coalesce(sum(owed) FILTER (WHERE D IS NOT NULL), 0) AS DECIMAL(28,2)) AS outstanding,
       round(count(*) FILTER (WHERE status = 'Delinquent') / count(*), 6) AS default_rate
FROM states GROUP BY Year, Month
