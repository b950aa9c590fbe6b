SELECT LoanID,
       CASE WHEN DisbursedAmount IS NULL THEN Status
            WHEN p >= DisbursedAmount AND p > 0 THEN 'Closed'
            WHEN lenient_troubled AND DisbursedAmount - p > 0 THEN 'Delinquent'
            ELSE 'Active' END AS Status,
       CAST(CASE WHEN lenient_troubled AND DisbursedAmount IS NOT NULL AND DisbursedAmount - p > 0 THEN 1 ELSE 0 END
            AS INTEGER) AS DefaultFlag
FROM first_load_rows
