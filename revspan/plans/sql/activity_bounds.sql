SELECT lo AS min_month, hi AS max_month FROM bounds
