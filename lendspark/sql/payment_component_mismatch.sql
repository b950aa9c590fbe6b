SELECT LoanID, CustomerID, PaymentDate, PaymentAmount,
       CAST(PrincipalComponent + InterestComponent + LateFee AS DECIMAL(20,2)) AS parts_total,
       CAST(PaymentAmount - (PrincipalComponent + InterestComponent + LateFee) AS DECIMAL(21,2)) AS difference
FROM latest_repayments
WHERE PaymentAmount IS NOT NULL AND PrincipalComponent IS NOT NULL AND InterestComponent IS NOT NULL
  AND LateFee IS NOT NULL AND PrincipalComponent + InterestComponent + LateFee <> PaymentAmount
