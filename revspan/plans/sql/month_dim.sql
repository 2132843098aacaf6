SELECT * FROM month_dim
