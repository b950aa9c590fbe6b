WITH versions AS (
    SELECT * EXCLUDE (rn), md5(concat_ws('|', coalesce(FirstName, chr(1)), coalesce(LastName, chr(1)), coalesce(CAST(DOB AS VARCHAR), chr(1)),
        coalesce(Email, chr(1)), coalesce(Phone, chr(1)), coalesce(AddressLine1, chr(1)), coalesce(City, chr(1)),
        coalesce(State, chr(1)), coalesce(PostalCode, chr(1)), coalesce(Country, chr(1)))) AS attributes
    FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID, CreatedDate ORDER BY
              FirstName DESC NULLS LAST, LastName DESC NULLS LAST, DOB DESC NULLS LAST, Email DESC NULLS LAST,
              Phone DESC NULLS LAST, AddressLine1 DESC NULLS LAST, City DESC NULLS LAST, State DESC NULLS LAST,
              PostalCode DESC NULLS LAST, Country DESC NULLS LAST) AS rn FROM staged_customers)
    WHERE rn = 1
), starts AS (
    SELECT * FROM (SELECT *, lag(attributes) OVER (PARTITION BY CustomerID ORDER BY CreatedDate NULLS FIRST) AS before FROM versions)
    WHERE before IS NULL OR before <> attributes
)
SELECT CustomerID, FirstName, LastName, DOB, Email, Phone, AddressLine1, City, State, PostalCode, Country,
       CreatedDate AS valid_from,
       lead(CreatedDate) OVER (PARTITION BY CustomerID ORDER BY CreatedDate NULLS FIRST) AS valid_to,
       row_number() OVER (PARTITION BY CustomerID ORDER BY CreatedDate DESC NULLS LAST) = 1 AS is_current
FROM starts
