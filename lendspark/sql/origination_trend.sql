SELECT CAST(OriginationDateKey // 10000 AS INTEGER) AS Year, CAST((OriginationDateKey // 100) % 100 AS INTEGER) AS Month,
       CAST(count(*) AS BIGINT) AS loan_count,
       CAST(coalesce(sum(ApprovedAmount), 0) AS DECIMAL(28,2)) AS approved,
       CAST(coalesce(sum(DisbursedAmount), 0) AS DECIMAL(28,2)) AS disbursed
FROM warehouse_loan GROUP BY 1, 2
