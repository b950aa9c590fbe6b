SELECT CAST(LoanOriginationID AS BIGINT) AS LoanOriginationID, LoanID, CAST(CustomerID AS BIGINT) AS CustomerID,
       ApplicationDate, ApprovalDate, CAST(LoanAmount AS DECIMAL(18,2)) AS LoanAmount,
       CAST(InterestRate AS DECIMAL(5,4)) AS InterestRate, LoanTermMonths, LoanType, Channel, Status, CreatedDate
FROM origination_source
WHERE LoanOriginationID IS NOT NULL AND LoanID IS NOT NULL AND CustomerID IS NOT NULL
  AND length(LoanID) <= 50 AND coalesce(length(LoanType), 0) <= 50
  AND coalesce(length(Channel), 0) <= 50 AND coalesce(length(Status), 0) <= 50
