SELECT LoanID, OriginationDate, MaturityDate FROM dated_loan_rows
