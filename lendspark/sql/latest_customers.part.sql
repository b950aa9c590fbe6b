SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY
        CreatedDate DESC NULLS LAST, FirstName DESC NULLS LAST, LastName DESC NULLS LAST, DOB DESC NULLS LAST,
        Email DESC NULLS LAST, Phone DESC NULLS LAST, AddressLine1 DESC NULLS LAST, City DESC NULLS LAST,
        State DESC NULLS LAST, PostalCode DESC NULLS LAST, Country DESC NULLS LAST) AS rn
    FROM staged_customers
) WHERE rn = 1
