SELECT * FROM latest_repayments
