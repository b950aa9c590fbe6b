SELECT * FROM staged_disbursements
