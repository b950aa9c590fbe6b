SELECT * FROM staged_customers
