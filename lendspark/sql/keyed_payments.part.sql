SELECT *, CAST(strftime(PaymentDate, '%Y%m%d') AS INTEGER) AS PaymentDateKey
FROM latest_repayments
WHERE PaymentDate BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
