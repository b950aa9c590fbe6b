SELECT LoanID, CustomerID, PaymentDate, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(count(DISTINCT PaymentAmount) AS BIGINT) AS distinct_amounts,
       min(PaymentAmount) AS min_amount, max(PaymentAmount) AS max_amount,
       CAST(coalesce(sum(PaymentAmount), 0) AS DECIMAL(28,2)) AS total_amount
FROM latest_repayments GROUP BY LoanID, CustomerID, PaymentDate
HAVING count(DISTINCT PaymentAmount) >= 2
