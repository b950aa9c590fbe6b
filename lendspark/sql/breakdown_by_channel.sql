SELECT Channel, loan_count, approved, disbursed, repaid, outstanding, default_count,
       round(CAST(default_count AS DOUBLE) / nullif(loan_count, 0), 6) AS default_rate,
       round(CAST(repaid AS DOUBLE) / nullif(CAST(disbursed AS DOUBLE), 0), 6) AS collection_ratio
FROM (
    SELECT Channel, CAST(count(*) AS BIGINT) AS loan_count,
           CAST(coalesce(sum(ApprovedAmount), 0) AS DECIMAL(28,2)) AS approved,
           CAST(coalesce(sum(DisbursedAmount), 0) AS DECIMAL(28,2)) AS disbursed,
           CAST(coalesce(sum(TotalPaidAmount), 0) AS DECIMAL(28,2)) AS repaid,
           CAST(coalesce(sum(OutstandingPrincipal), 0) AS DECIMAL(28,2)) AS outstanding,
           CAST(coalesce(sum(coalesce(DefaultFlag, 0)), 0) AS BIGINT) AS default_count
    FROM warehouse_loan GROUP BY Channel
)
