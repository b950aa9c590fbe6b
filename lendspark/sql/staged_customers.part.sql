SELECT CAST(CustomerID AS BIGINT) AS CustomerID, FirstName, LastName, DOB, Email, Phone, AddressLine1,
       City, State, PostalCode, Country, CreatedDate
FROM customer_source
WHERE CustomerID IS NOT NULL
  AND coalesce(length(FirstName), 0) <= 50 AND coalesce(length(LastName), 0) <= 50
  AND coalesce(length(Email), 0) <= 100 AND coalesce(length(Phone), 0) <= 20
  AND coalesce(length(AddressLine1), 0) <= 100 AND coalesce(length(City), 0) <= 50
  AND coalesce(length(State), 0) <= 50 AND coalesce(length(PostalCode), 0) <= 20
  AND coalesce(length(Country), 0) <= 50
