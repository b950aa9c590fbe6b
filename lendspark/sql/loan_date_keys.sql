SELECT * FROM keyed_loans
