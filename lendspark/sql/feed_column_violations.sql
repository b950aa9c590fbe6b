SELECT feed, column_name, rule, CAST(violation_count AS BIGINT) AS violation_count FROM (
    SELECT 'customer' AS feed, 'CustomerID' AS column_name, 'required' AS rule, count(*) FILTER (WHERE CustomerID IS NULL) AS violation_count FROM customer_source
    UNION ALL SELECT 'customer', 'FirstName', 'too_long', count(*) FILTER (WHERE length(FirstName) > 50) FROM customer_source
    UNION ALL SELECT 'customer', 'LastName', 'too_long', count(*) FILTER (WHERE length(LastName) > 50) FROM customer_source
    UNION ALL SELECT 'customer', 'Email', 'too_long', count(*) FILTER (WHERE length(Email) > 100) FROM customer_source
    UNION ALL SELECT 'customer', 'Phone', 'too_long', count(*) FILTER (WHERE length(Phone) > 20) FROM customer_source
    UNION ALL SELECT 'customer', 'AddressLine1', 'too_long', count(*) FILTER (WHERE length(AddressLine1) > 100) FROM customer_source
    UNION ALL SELECT 'customer', 'City', 'too_long', count(*) FILTER (WHERE length(City) > 50) FROM customer_source
    UNION ALL SELECT 'customer', 'State', 'too_long', count(*) FILTER (WHERE length(State) > 50) FROM customer_source
    UNION ALL SELECT 'customer', 'PostalCode', 'too_long', count(*) FILTER (WHERE length(PostalCode) > 20) FROM customer_source
    UNION ALL SELECT 'customer', 'Country', 'too_long', count(*) FILTER (WHERE length(Country) > 50) FROM customer_source
    UNION ALL SELECT 'origination', 'LoanOriginationID', 'required', count(*) FILTER (WHERE LoanOriginationID IS NULL) FROM origination_source
    UNION ALL SELECT 'origination', 'LoanID', 'required', count(*) FILTER (WHERE LoanID IS NULL) FROM origination_source
    UNION ALL SELECT 'origination', 'CustomerID', 'required', count(*) FILTER (WHERE CustomerID IS NULL) FROM origination_source
    UNION ALL SELECT 'origination', 'LoanID', 'too_long', count(*) FILTER (WHERE length(LoanID) > 50) FROM origination_source
    UNION ALL SELECT 'origination', 'LoanType', 'too_long', count(*) FILTER (WHERE length(LoanType) > 50) FROM origination_source
    UNION ALL SELECT 'origination', 'Channel', 'too_long', count(*) FILTER (WHERE length(Channel) > 50) FROM origination_source
    UNION ALL SELECT 'origination', 'Status', 'too_long', count(*) FILTER (WHERE length(Status) > 50) FROM origination_source
    UNION ALL SELECT 'disbursement', 'DisbursementID', 'required', count(*) FILTER (WHERE DisbursementID IS NULL) FROM parsed_disbursements
    UNION ALL SELECT 'disbursement', 'LoanID', 'required', count(*) FILTER (WHERE LoanID IS NULL) FROM parsed_disbursements
    UNION ALL SELECT 'disbursement', 'CustomerID', 'required', count(*) FILTER (WHERE CustomerID IS NULL) FROM parsed_disbursements
    UNION ALL SELECT 'disbursement', 'LoanID', 'too_long', count(*) FILTER (WHERE length(LoanID) > 50) FROM parsed_disbursements
    UNION ALL SELECT 'disbursement', 'DisbursementMethod', 'too_long', count(*) FILTER (WHERE length(DisbursementMethod) > 50) FROM parsed_disbursements
    UNION ALL SELECT 'disbursement', 'DisbursementID', 'unparseable', count(*) FILTER (WHERE DisbursementID IS NOT NULL AND p_id IS NULL) FROM parsed_disbursements
    UNION ALL SELECT 'disbursement', 'CustomerID', 'unparseable', count(*) FILTER (WHERE CustomerID IS NOT NULL AND p_cust IS NULL) FROM parsed_disbursements
    UNION ALL SELECT 'disbursement', 'DisbursementDate', 'unparseable', count(*) FILTER (WHERE DisbursementDate IS NOT NULL AND p_date IS NULL) FROM parsed_disbursements
    UNION ALL SELECT 'disbursement', 'DisbursedAmount', 'unparseable', count(*) FILTER (WHERE DisbursedAmount IS NOT NULL AND p_amount IS NULL) FROM parsed_disbursements
    UNION ALL SELECT 'disbursement', 'CreatedDate', 'unparseable', count(*) FILTER (WHERE CreatedDate IS NOT NULL AND p_created IS NULL) FROM parsed_disbursements
    UNION ALL SELECT 'repayment', 'RepaymentID', 'required', count(*) FILTER (WHERE RepaymentID IS NULL) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'LoanID', 'required', count(*) FILTER (WHERE LoanID IS NULL) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'CustomerID', 'required', count(*) FILTER (WHERE CustomerID IS NULL) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'LoanID', 'too_long', count(*) FILTER (WHERE length(LoanID) > 50) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'PaymentStatus', 'too_long', count(*) FILTER (WHERE length(PaymentStatus) > 20) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'RepaymentID', 'unparseable', count(*) FILTER (WHERE RepaymentID IS NOT NULL AND p_id IS NULL) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'CustomerID', 'unparseable', count(*) FILTER (WHERE CustomerID IS NOT NULL AND p_cust IS NULL) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'PaymentDate', 'unparseable', count(*) FILTER (WHERE PaymentDate IS NOT NULL AND p_date IS NULL) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'PaymentAmount', 'unparseable', count(*) FILTER (WHERE PaymentAmount IS NOT NULL AND p_amount IS NULL) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'PrincipalComponent', 'unparseable', count(*) FILTER (WHERE PrincipalComponent IS NOT NULL AND p_principal IS NULL) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'InterestComponent', 'unparseable', count(*) FILTER (WHERE InterestComponent IS NOT NULL AND p_interest IS NULL) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'LateFee', 'unparseable', count(*) FILTER (WHERE LateFee IS NOT NULL AND p_fee IS NULL) FROM parsed_repayments
    UNION ALL SELECT 'repayment', 'CreatedDate', 'unparseable', count(*) FILTER (WHERE CreatedDate IS NOT NULL AND p_created IS NULL) FROM parsed_repayments
) WHERE violation_count > 0
