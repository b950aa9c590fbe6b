SELECT * EXCLUDE (PreviousStatus, PreviousDefaultFlag) FROM refreshed_loans
