SELECT * FROM attached_loans
