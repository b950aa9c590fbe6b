SELECT CAST(DisbursementDateKey // 10000 AS INTEGER) AS Year,
       CAST(((DisbursementDateKey // 100) % 100 + 2) // 3 AS INTEGER) AS Quarter,
       CAST(count(*) AS BIGINT) AS loan_count,
       CAST(coalesce(sum(ApprovedAmount), 0) AS DECIMAL(28,2)) AS approved,
       CAST(coalesce(sum(DisbursedAmount), 0) AS DECIMAL(28,2)) AS disbursed,
       CAST(coalesce(sum(TotalPaidAmount), 0) AS DECIMAL(28,2)) AS repaid,
       CAST(coalesce(sum(OutstandingPrincipal), 0) AS DECIMAL(28,2)) AS outstanding
FROM warehouse_loan WHERE DisbursementDateKey IS NOT NULL GROUP BY 1, 2
