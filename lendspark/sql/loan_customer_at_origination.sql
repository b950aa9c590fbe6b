WITH ranked AS (
    SELECT l.LoanID, l.CustomerID, strptime(CAST(l.OriginationDateKey AS VARCHAR), '%Y%m%d')::DATE AS OriginationDate, c.*,
           c.CustomerID IS NOT NULL AS found,
           c.valid_from IS NULL OR CAST(c.valid_from AS DATE) <= strptime(CAST(l.OriginationDateKey AS VARCHAR), '%Y%m%d')::DATE AS early
    FROM warehouse_loan l LEFT JOIN customer_states c ON c.CustomerID = l.CustomerID
), chosen AS (
    SELECT *, row_number() OVER (PARTITION BY LoanID ORDER BY early DESC,
        CASE WHEN early THEN -epoch(coalesce(valid_from, TIMESTAMP '1000-01-01')) ELSE epoch(valid_from) END) AS place
    FROM ranked
)
SELECT LoanID, CustomerID, OriginationDate, FirstName, LastName, AddressLine1, City, State, PostalCode, Country,
       valid_from, is_current, CASE WHEN found THEN early END AS known_then
FROM chosen WHERE place = 1
