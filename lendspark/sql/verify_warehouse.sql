SELECT check_name, violations, violations = 0 AS passed FROM (
    SELECT 'one_row_per_customer' AS check_name,
           CAST(count(*) AS BIGINT) AS violations
    FROM (SELECT CustomerID FROM warehouse_customer GROUP BY CustomerID HAVING count(*) > 1)
    UNION ALL
    SELECT 'one_row_per_loan', CAST(count(*) AS BIGINT)
    FROM (SELECT LoanID FROM warehouse_loan GROUP BY LoanID HAVING count(*) > 1)
    UNION ALL
    SELECT 'one_row_per_payment', CAST(count(*) AS BIGINT)
    FROM (SELECT 1 FROM warehouse_repayment GROUP BY LoanID, CustomerID, PaymentDateKey, PaymentAmount HAVING count(*) > 1)
    UNION ALL
    SELECT 'loan_metrics_current', CAST(count(*) AS BIGINT)
    FROM warehouse_loan w JOIN refreshed_loans r ON r.LoanKey IS NOT DISTINCT FROM w.LoanKey AND r.LoanID = w.LoanID
    WHERE w.TotalPaidAmount IS DISTINCT FROM r.TotalPaidAmount
       OR w.OutstandingPrincipal IS DISTINCT FROM r.OutstandingPrincipal
       OR w.Status IS DISTINCT FROM r.Status OR w.DefaultFlag IS DISTINCT FROM r.DefaultFlag
    UNION ALL
    SELECT 'date_keys_in_calendar', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
        SELECT count(*) AS n FROM warehouse_loan WHERE OriginationDateKey NOT IN (SELECT DateKey FROM default_calendar_keys)
        UNION ALL SELECT count(*) FROM warehouse_loan WHERE DisbursementDateKey NOT IN (SELECT DateKey FROM default_calendar_keys)
        UNION ALL SELECT count(*) FROM warehouse_loan WHERE MaturityDateKey NOT IN (SELECT DateKey FROM default_calendar_keys)
        UNION ALL SELECT count(*) FROM warehouse_repayment WHERE PaymentDateKey NOT IN (SELECT DateKey FROM default_calendar_keys)
    )
)
