SELECT * FROM latest_disbursements
