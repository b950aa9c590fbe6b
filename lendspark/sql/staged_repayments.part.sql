SELECT p_id AS RepaymentID, LoanID, p_cust AS CustomerID, p_date AS PaymentDate, p_amount AS PaymentAmount,
       p_principal AS PrincipalComponent, p_interest AS InterestComponent, p_fee AS LateFee, PaymentStatus,
       p_created AS CreatedDate
FROM parsed_repayments
WHERE RepaymentID IS NOT NULL AND LoanID IS NOT NULL AND CustomerID IS NOT NULL
  AND p_id IS NOT NULL AND p_cust IS NOT NULL
  AND (PaymentDate IS NULL OR p_date IS NOT NULL)
  AND (PaymentAmount IS NULL OR p_amount IS NOT NULL)
  AND (PrincipalComponent IS NULL OR p_principal IS NOT NULL)
  AND (InterestComponent IS NULL OR p_interest IS NOT NULL)
  AND (LateFee IS NULL OR p_fee IS NOT NULL)
  AND (CreatedDate IS NULL OR p_created IS NOT NULL)
  AND length(LoanID) <= 50 AND coalesce(length(PaymentStatus), 0) <= 20
