SELECT CAST(count(*) AS BIGINT) AS loan_count,
       CAST(coalesce(sum(coalesce(DefaultFlag, 0)), 0) AS BIGINT) AS default_count,
       round(CAST(coalesce(sum(coalesce(DefaultFlag, 0)), 0) AS DOUBLE) / nullif(count(*), 0), 6) AS default_rate
FROM warehouse_loan
