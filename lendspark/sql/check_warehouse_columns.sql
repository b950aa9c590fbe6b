SELECT *, violations = 0 AS passed FROM (
    SELECT 'warehouse_customer' AS table_name, 'DimCustomerKey' AS column_name, 'required' AS rule, count(*) FILTER (WHERE DimCustomerKey IS NULL) AS violations FROM warehouse_customer
    UNION ALL SELECT 'warehouse_customer' AS table_name, 'CustomerID' AS column_name, 'required' AS rule, count(*) FILTER (WHERE CustomerID IS NULL) AS violations FROM warehouse_customer
    UNION ALL SELECT 'warehouse_customer', 'FirstName', 'too_long', count(*) FILTER (WHERE length(FirstName) > 50) FROM warehouse_customer
    UNION ALL SELECT 'warehouse_customer', 'LastName', 'too_long', count(*) FILTER (WHERE length(LastName) > 50) FROM warehouse_customer
    UNION ALL SELECT 'warehouse_customer', 'City', 'too_long', count(*) FILTER (WHERE length(City) > 50) FROM warehouse_customer
    UNION ALL SELECT 'warehouse_customer', 'State', 'too_long', count(*) FILTER (WHERE length(State) > 50) FROM warehouse_customer
    UNION ALL SELECT 'warehouse_customer', 'Country', 'too_long', count(*) FILTER (WHERE length(Country) > 50) FROM warehouse_customer
    UNION ALL SELECT 'warehouse_customer', 'Email', 'too_long', count(*) FILTER (WHERE length(Email) > 100) FROM warehouse_customer
    UNION ALL SELECT 'warehouse_customer', 'AddressLine1', 'too_long', count(*) FILTER (WHERE length(AddressLine1) > 100) FROM warehouse_customer
    UNION ALL SELECT 'warehouse_customer', 'Phone', 'too_long', count(*) FILTER (WHERE length(Phone) > 20) FROM warehouse_customer
    UNION ALL SELECT 'warehouse_customer', 'PostalCode', 'too_long', count(*) FILTER (WHERE length(PostalCode) > 20) FROM warehouse_customer
    UNION ALL SELECT 'warehouse_loan' AS table_name, 'LoanKey' AS column_name, 'required' AS rule, count(*) FILTER (WHERE LoanKey IS NULL) AS violations FROM warehouse_loan
    UNION ALL SELECT 'warehouse_loan' AS table_name, 'LoanID' AS column_name, 'required' AS rule, count(*) FILTER (WHERE LoanID IS NULL) AS violations FROM warehouse_loan
    UNION ALL SELECT 'warehouse_loan' AS table_name, 'CustomerID' AS column_name, 'required' AS rule, count(*) FILTER (WHERE CustomerID IS NULL) AS violations FROM warehouse_loan
    UNION ALL SELECT 'warehouse_loan' AS table_name, 'OriginationDateKey' AS column_name, 'required' AS rule, count(*) FILTER (WHERE OriginationDateKey IS NULL) AS violations FROM warehouse_loan
    UNION ALL SELECT 'warehouse_loan', 'LoanID', 'too_long', count(*) FILTER (WHERE length(LoanID) > 50) FROM warehouse_loan
    UNION ALL SELECT 'warehouse_loan', 'LoanType', 'too_long', count(*) FILTER (WHERE length(LoanType) > 50) FROM warehouse_loan
    UNION ALL SELECT 'warehouse_loan', 'Channel', 'too_long', count(*) FILTER (WHERE length(Channel) > 50) FROM warehouse_loan
    UNION ALL SELECT 'warehouse_loan', 'Status', 'too_long', count(*) FILTER (WHERE length(Status) > 50) FROM warehouse_loan
    UNION ALL SELECT 'warehouse_repayment' AS table_name, 'RepaymentKey' AS column_name, 'required' AS rule, count(*) FILTER (WHERE RepaymentKey IS NULL) AS violations FROM warehouse_repayment
    UNION ALL SELECT 'warehouse_repayment' AS table_name, 'LoanID' AS column_name, 'required' AS rule, count(*) FILTER (WHERE LoanID IS NULL) AS violations FROM warehouse_repayment
    UNION ALL SELECT 'warehouse_repayment' AS table_name, 'CustomerID' AS column_name, 'required' AS rule, count(*) FILTER (WHERE CustomerID IS NULL) AS violations FROM warehouse_repayment
    UNION ALL SELECT 'warehouse_repayment' AS table_name, 'PaymentDateKey' AS column_name, 'required' AS rule, count(*) FILTER (WHERE PaymentDateKey IS NULL) AS violations FROM warehouse_repayment
    UNION ALL SELECT 'warehouse_repayment', 'LoanID', 'too_long', count(*) FILTER (WHERE length(LoanID) > 50) FROM warehouse_repayment
    UNION ALL SELECT 'warehouse_repayment', 'PaymentStatus', 'too_long', count(*) FILTER (WHERE length(PaymentStatus) > 20) FROM warehouse_repayment
)
