SELECT child_table, child_column, child_value, CAST(row_count AS BIGINT) AS row_count, enforced FROM (
    SELECT 'warehouse_loan' AS child_table, 'CustomerID' AS child_column, CAST(CustomerID AS VARCHAR) AS child_value,
           count(*) AS row_count, true AS enforced
    FROM warehouse_loan WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM warehouse_customer WHERE CustomerID IS NOT NULL)
    GROUP BY CustomerID
    UNION ALL SELECT 'warehouse_loan', 'OriginationDateKey', CAST(OriginationDateKey AS VARCHAR), count(*), true
    FROM warehouse_loan WHERE OriginationDateKey IS NOT NULL AND OriginationDateKey NOT IN (SELECT DateKey FROM default_calendar_keys)
    GROUP BY OriginationDateKey
    UNION ALL SELECT 'warehouse_loan', 'DisbursementDateKey', CAST(DisbursementDateKey AS VARCHAR), count(*), true
    FROM warehouse_loan WHERE DisbursementDateKey IS NOT NULL AND DisbursementDateKey NOT IN (SELECT DateKey FROM default_calendar_keys)
    GROUP BY DisbursementDateKey
    UNION ALL SELECT 'warehouse_loan', 'MaturityDateKey', CAST(MaturityDateKey AS VARCHAR), count(*), true
    FROM warehouse_loan WHERE MaturityDateKey IS NOT NULL AND MaturityDateKey NOT IN (SELECT DateKey FROM default_calendar_keys)
    GROUP BY MaturityDateKey
    UNION ALL SELECT 'warehouse_repayment', 'CustomerID', CAST(CustomerID AS VARCHAR), count(*), true
    FROM warehouse_repayment WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM warehouse_customer WHERE CustomerID IS NOT NULL)
    GROUP BY CustomerID
    UNION ALL SELECT 'warehouse_repayment', 'PaymentDateKey', CAST(PaymentDateKey AS VARCHAR), count(*), true
    FROM warehouse_repayment WHERE PaymentDateKey IS NOT NULL AND PaymentDateKey NOT IN (SELECT DateKey FROM default_calendar_keys)
    GROUP BY PaymentDateKey
    UNION ALL SELECT 'warehouse_repayment', 'LoanID', LoanID, count(*), false
    FROM warehouse_repayment WHERE LoanID IS NOT NULL AND LoanID NOT IN (SELECT LoanID FROM warehouse_loan WHERE LoanID IS NOT NULL)
    GROUP BY LoanID
)
