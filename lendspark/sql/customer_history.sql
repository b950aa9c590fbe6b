SELECT * FROM customer_states
