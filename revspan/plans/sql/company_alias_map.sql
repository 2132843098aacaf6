SELECT * FROM aliases
