SELECT * FROM customer_dim
