SELECT o.LoanID, o.CustomerID, o.ApplicationDate, o.ApprovalDate, o.LoanAmount AS ApprovedAmount, o.InterestRate,
       o.LoanTermMonths, o.LoanType, o.Channel, o.Status, d.DisbursementDate, d.DisbursedAmount
FROM latest_originations o LEFT JOIN latest_disbursements d ON d.LoanID = o.LoanID
