SELECT CAST(PaymentDateKey // 10000 AS INTEGER) AS Year, CAST((PaymentDateKey // 100) % 100 AS INTEGER) AS Month,
       CAST(count(*) AS BIGINT) AS payment_count,
       CAST(coalesce(sum(PaymentAmount), 0) AS DECIMAL(28,2)) AS amount,
       CAST(coalesce(sum(PrincipalComponent), 0) AS DECIMAL(28,2)) AS principal,
       CAST(coalesce(sum(InterestComponent), 0) AS DECIMAL(28,2)) AS interest,
       CAST(coalesce(sum(LateFee), 0) AS DECIMAL(28,2)) AS late_fee
FROM warehouse_repayment GROUP BY 1, 2
