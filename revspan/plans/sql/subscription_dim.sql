SELECT * FROM subscription_dim
