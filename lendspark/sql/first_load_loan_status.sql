SELECT LoanID, CustomerID, OriginationDateKey, DisbursementDateKey, MaturityDateKey, ApprovedAmount, DisbursedAmount,
       LoanType, Channel,
       CASE WHEN DisbursedAmount IS NULL THEN Status
            WHEN p >= DisbursedAmount AND p > 0 THEN 'Closed'
            WHEN troubled AND DisbursedAmount - p > 0 THEN 'Delinquent'
            ELSE 'Active' END AS Status,
       total_paid AS TotalPaidAmount,
       CAST(CASE WHEN DisbursedAmount IS NULL THEN DisbursedAmount ELSE greatest(DisbursedAmount - p, 0) END
            AS DECIMAL(18,2)) AS OutstandingPrincipal,
       CAST(CASE WHEN troubled AND DisbursedAmount IS NOT NULL AND DisbursedAmount - p > 0 THEN 1 ELSE 0 END AS INTEGER)
            AS DefaultFlag
FROM first_load_rows
