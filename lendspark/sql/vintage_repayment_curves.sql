WITH loans AS (
    SELECT LoanID, DisbursedAmount, OriginationDateKey // 10000 AS y, (OriginationDateKey // 100) % 100 AS m
    FROM warehouse_loan WHERE DisbursedAmount > 0
), vintages AS (
    SELECT y, (m + 2) // 3 AS q, sum(DisbursedAmount) AS disbursed FROM loans GROUP BY ALL
), grid AS (
    SELECT y, q, disbursed, unnest(range(0, 2025 * 12 + 12 - (y * 12 + q * 3) + 1)) AS n FROM vintages
), payments AS (
    SELECT y, (m + 2) // 3 AS q, PaymentAmount, PrincipalComponent,
           greatest(0, (PaymentDateKey // 10000) * 12 + (PaymentDateKey // 100) % 100 - y * 12 - m) AS age
    FROM loans JOIN warehouse_repayment USING (LoanID)
)
SELECT CAST(g.y AS INTEGER) AS Year, CAST(g.q AS INTEGER) AS Quarter, CAST(n AS INTEGER) AS months_on_book,
       CAST(disbursed AS DECIMAL(28,2)) AS disbursed, CAST(coalesce(sum(PaymentAmount), 0) AS DECIMAL(28,2)) AS collected,
       CAST(coalesce(sum(PrincipalComponent), 0) AS DECIMAL(28,2)) AS principal_repaid,
       round(CAST(coalesce(sum(PrincipalComponent), 0) AS DOUBLE) / CAST(disbursed AS DOUBLE), 6) AS repaid_share
FROM grid g LEFT JOIN payments p ON p.y = g.y AND p.q = g.q AND p.age <= n
GROUP BY g.y, g.q, n, disbursed
