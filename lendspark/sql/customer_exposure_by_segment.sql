WITH per_customer AS (
    SELECT CustomerID, LoanType, CAST(coalesce(sum(OutstandingPrincipal), 0) AS DECIMAL(28,2)) AS o
    FROM warehouse_loan GROUP BY CustomerID, LoanType
)
SELECT c.Country, p.LoanType, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(sum(p.o) AS DECIMAL(28,2)) AS outstanding,
       CAST(max(p.o) AS DECIMAL(28,2)) AS largest_customer_outstanding,
       round(CAST(max(p.o) AS DOUBLE) / nullif(CAST(sum(p.o) AS DOUBLE), 0), 6) AS largest_customer_share
FROM per_customer p LEFT JOIN warehouse_customer c ON c.CustomerID = p.CustomerID
GROUP BY c.Country, p.LoanType
