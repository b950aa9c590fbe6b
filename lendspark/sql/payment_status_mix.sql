SELECT Year, Month, PaymentStatus, payment_count, amount,
       round(CAST(payment_count AS DOUBLE) / sum(payment_count) OVER (PARTITION BY Year, Month), 6) AS share_of_month
FROM (
    SELECT CAST(PaymentDateKey // 10000 AS INTEGER) AS Year, CAST((PaymentDateKey // 100) % 100 AS INTEGER) AS Month,
           PaymentStatus, CAST(count(*) AS BIGINT) AS payment_count,
           CAST(coalesce(sum(PaymentAmount), 0) AS DECIMAL(28,2)) AS amount
    FROM warehouse_repayment GROUP BY 1, 2, 3
)
