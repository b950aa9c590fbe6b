SELECT p_id AS DisbursementID, LoanID, p_cust AS CustomerID, p_date AS DisbursementDate,
       p_amount AS DisbursedAmount, DisbursementMethod, p_created AS CreatedDate
FROM parsed_disbursements
WHERE DisbursementID IS NOT NULL AND LoanID IS NOT NULL AND CustomerID IS NOT NULL
  AND p_id IS NOT NULL AND p_cust IS NOT NULL
  AND (DisbursementDate IS NULL OR p_date IS NOT NULL)
  AND (DisbursedAmount IS NULL OR p_amount IS NOT NULL)
  AND (CreatedDate IS NULL OR p_created IS NOT NULL)
  AND length(LoanID) <= 50 AND coalesce(length(DisbursementMethod), 0) <= 50
