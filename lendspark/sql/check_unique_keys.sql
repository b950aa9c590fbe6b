SELECT table_name, column_name, key_value, CAST(occurrences AS BIGINT) AS occurrences FROM (
    SELECT 'warehouse_customer' AS table_name, 'DimCustomerKey' AS column_name, CAST(DimCustomerKey AS VARCHAR) AS key_value, count(*) AS occurrences
    FROM warehouse_customer WHERE DimCustomerKey IS NOT NULL GROUP BY DimCustomerKey HAVING count(*) > 1
    UNION ALL SELECT 'warehouse_customer', 'CustomerID', CAST(CustomerID AS VARCHAR), count(*)
    FROM warehouse_customer WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING count(*) > 1
    UNION ALL SELECT 'warehouse_loan', 'LoanKey', CAST(LoanKey AS VARCHAR), count(*)
    FROM warehouse_loan WHERE LoanKey IS NOT NULL GROUP BY LoanKey HAVING count(*) > 1
    UNION ALL SELECT 'warehouse_loan', 'LoanID', LoanID, count(*)
    FROM warehouse_loan WHERE LoanID IS NOT NULL GROUP BY LoanID HAVING count(*) > 1
    UNION ALL SELECT 'warehouse_repayment', 'RepaymentKey', CAST(RepaymentKey AS VARCHAR), count(*)
    FROM warehouse_repayment WHERE RepaymentKey IS NOT NULL GROUP BY RepaymentKey HAVING count(*) > 1
    UNION ALL SELECT 'origination_source', 'LoanOriginationID', CAST(LoanOriginationID AS VARCHAR), count(*)
    FROM staged_originations WHERE LoanOriginationID IS NOT NULL GROUP BY LoanOriginationID HAVING count(*) > 1
    UNION ALL SELECT 'disbursement_file', 'DisbursementID', CAST(DisbursementID AS VARCHAR), count(*)
    FROM staged_disbursements WHERE DisbursementID IS NOT NULL GROUP BY DisbursementID HAVING count(*) > 1
    UNION ALL SELECT 'repayment_file', 'RepaymentID', CAST(RepaymentID AS VARCHAR), count(*)
    FROM staged_repayments WHERE RepaymentID IS NOT NULL GROUP BY RepaymentID HAVING count(*) > 1
)
