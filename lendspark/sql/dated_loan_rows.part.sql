SELECT *,
       CAST(CASE WHEN OriginationDate IS NOT NULL AND LoanTermMonths IS NOT NULL
                 THEN OriginationDate + to_months(LoanTermMonths) END AS DATE) AS MaturityDate
FROM (SELECT *, coalesce(ApprovalDate, ApplicationDate) AS OriginationDate FROM attached_loans)
