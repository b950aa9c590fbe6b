SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LoanID, CustomerID, PaymentDate, PaymentAmount ORDER BY
        CreatedDate DESC NULLS LAST, RepaymentID DESC NULLS LAST, PrincipalComponent DESC NULLS LAST,
        InterestComponent DESC NULLS LAST, LateFee DESC NULLS LAST, PaymentStatus DESC NULLS LAST) AS rn
    FROM staged_repayments
    WHERE LoanID IS NOT NULL AND CustomerID IS NOT NULL AND PaymentDate IS NOT NULL
) WHERE rn = 1
