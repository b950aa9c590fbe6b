SELECT LoanType, Channel, loan_count, default_rate, collection_ratio,
       CAST(rank() OVER (ORDER BY default_rate ASC NULLS LAST, collection_ratio DESC NULLS LAST) AS INTEGER) AS segment_rank
FROM (
    SELECT LoanType, Channel, CAST(count(*) AS BIGINT) AS loan_count,
           round(CAST(coalesce(sum(coalesce(DefaultFlag, 0)), 0) AS DOUBLE) / count(*), 6) AS default_rate,
           round(CAST(coalesce(sum(TotalPaidAmount), 0) AS DOUBLE)
                 / nullif(CAST(coalesce(sum(DisbursedAmount), 0) AS DOUBLE), 0), 6) AS collection_ratio
    FROM warehouse_loan GROUP BY LoanType, Channel
)
