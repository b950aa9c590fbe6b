SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LoanID ORDER BY
        CreatedDate DESC NULLS LAST, DisbursementID DESC NULLS LAST, CustomerID DESC NULLS LAST,
        DisbursementDate DESC NULLS LAST, DisbursedAmount DESC NULLS LAST, DisbursementMethod DESC NULLS LAST) AS rn
    FROM staged_disbursements
) WHERE rn = 1
