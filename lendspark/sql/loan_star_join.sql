SELECT l.LoanKey, l.LoanID, l.CustomerID, c.FirstName, c.LastName, l.OriginationDateKey,
       CASE WHEN d IS NOT NULL THEN CAST(year(d) AS INTEGER) END AS Year,
       CASE WHEN d IS NOT NULL THEN CAST(quarter(d) AS INTEGER) END AS Quarter,
       CASE WHEN d IS NOT NULL THEN CAST(month(d) AS INTEGER) END AS Month,
       CASE WHEN d IS NOT NULL THEN monthname(d) END AS MonthName,
       l.LoanType, l.Channel, l.Status, l.ApprovedAmount, l.DisbursedAmount, l.TotalPaidAmount,
       l.OutstandingPrincipal, l.DefaultFlag
FROM (
    SELECT *, CASE WHEN try_strptime(CAST(OriginationDateKey AS VARCHAR), '%Y%m%d')::DATE
                        BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
                   THEN try_strptime(CAST(OriginationDateKey AS VARCHAR), '%Y%m%d')::DATE END AS d
    FROM warehouse_loan
) l LEFT JOIN warehouse_customer c ON c.CustomerID = l.CustomerID
