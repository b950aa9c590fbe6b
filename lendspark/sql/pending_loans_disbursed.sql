SELECT LoanID, Status, ApprovalDate, DisbursementDate, DisbursedAmount
FROM attached_loans
WHERE Status IS DISTINCT FROM 'Approved' AND (DisbursedAmount IS NOT NULL OR DisbursementDate IS NOT NULL)
