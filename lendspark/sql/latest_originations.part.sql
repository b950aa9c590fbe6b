SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LoanID ORDER BY
        CreatedDate DESC NULLS LAST, LoanOriginationID DESC NULLS LAST, CustomerID DESC NULLS LAST,
        ApplicationDate DESC NULLS LAST, ApprovalDate DESC NULLS LAST, LoanAmount DESC NULLS LAST,
        InterestRate DESC NULLS LAST, LoanTermMonths DESC NULLS LAST, LoanType DESC NULLS LAST,
        Channel DESC NULLS LAST, Status DESC NULLS LAST) AS rn
    FROM staged_originations
) WHERE rn = 1
