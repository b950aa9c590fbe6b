SELECT * FROM staged_repayments
