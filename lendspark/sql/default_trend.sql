SELECT CAST(OriginationDateKey // 10000 AS INTEGER) AS Year, CAST((OriginationDateKey // 100) % 100 AS INTEGER) AS Month,
       CAST(count(*) AS BIGINT) AS loan_count,
       CAST(coalesce(sum(coalesce(DefaultFlag, 0)), 0) AS BIGINT) AS default_count,
       round(CAST(coalesce(sum(coalesce(DefaultFlag, 0)), 0) AS DOUBLE) / count(*), 6) AS default_rate
FROM warehouse_loan GROUP BY 1, 2
