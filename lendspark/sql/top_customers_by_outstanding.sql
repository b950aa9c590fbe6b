SELECT CAST(row_number() OVER (ORDER BY outstanding DESC, m.CustomerID ASC) AS INTEGER) AS exposure_rank,
       m.CustomerID, c.FirstName, c.LastName, loan_count, outstanding
FROM (
    SELECT CustomerID, CAST(count(*) AS BIGINT) AS loan_count,
           CAST(coalesce(sum(OutstandingPrincipal), 0) AS DECIMAL(28,2)) AS outstanding
    FROM warehouse_loan GROUP BY CustomerID
) m LEFT JOIN warehouse_customer c ON c.CustomerID = m.CustomerID
ORDER BY outstanding DESC, m.CustomerID ASC
LIMIT 20
