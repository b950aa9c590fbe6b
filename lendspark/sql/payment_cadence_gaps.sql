WITH months AS (
    SELECT DISTINCT LoanID, (PaymentDateKey // 10000) * 12 + (PaymentDateKey // 100) % 100 - 1 AS m
    FROM warehouse_repayment WHERE PaymentDateKey IS NOT NULL AND LoanID IS NOT NULL
), loans AS (
    SELECT LoanKey, LoanID, CustomerID,
           (MaturityDateKey // 10000) * 12 + (MaturityDateKey // 100) % 100 - 1 AS maturity
    FROM warehouse_loan
), paid AS (
    SELECT l.LoanKey, l.LoanID, l.CustomerID, p.m
    FROM loans l JOIN months p ON p.LoanID = l.LoanID
    WHERE l.maturity IS NULL OR p.m <= l.maturity
), spans AS (
    SELECT LoanKey, LoanID, CustomerID, min(m) AS first_m, max(m) AS last_m, count(*) AS n
    FROM paid GROUP BY LoanKey, LoanID, CustomerID
), gaps AS (
    -- A month after a gap: paid, the month before unpaid, and not the first paid month.
    SELECT p.LoanKey, p.LoanID, p.CustomerID,
           p.m - (SELECT max(q.m) FROM paid q WHERE q.LoanKey IS NOT DISTINCT FROM p.LoanKey
                  AND q.LoanID = p.LoanID AND q.CustomerID IS NOT DISTINCT FROM p.CustomerID AND q.m < p.m) - 1 AS gap
    FROM paid p
)
SELECT s.LoanKey, s.LoanID, s.CustomerID,
       make_date(CAST(s.first_m // 12 AS INTEGER), CAST(s.first_m % 12 + 1 AS INTEGER), 1) AS first_payment_month,
       make_date(CAST(s.last_m // 12 AS INTEGER), CAST(s.last_m % 12 + 1 AS INTEGER), 1) AS last_payment_month,
       CAST(s.n AS BIGINT) AS months_paid,
       CAST(s.last_m - s.first_m + 1 - s.n AS BIGINT) AS missing_months,
       CAST((SELECT count(*) FROM gaps g WHERE g.LoanKey IS NOT DISTINCT FROM s.LoanKey AND g.LoanID = s.LoanID
             AND g.CustomerID IS NOT DISTINCT FROM s.CustomerID AND g.gap > 0) AS BIGINT) AS gap_count,
       CAST(coalesce((SELECT max(g.gap) FROM gaps g WHERE g.LoanKey IS NOT DISTINCT FROM s.LoanKey
             AND g.LoanID = s.LoanID AND g.CustomerID IS NOT DISTINCT FROM s.CustomerID), 0) AS BIGINT) AS longest_gap
FROM spans s
WHERE s.last_m - s.first_m + 1 - s.n > 0
