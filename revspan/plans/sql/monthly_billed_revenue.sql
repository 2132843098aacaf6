SELECT * FROM billed
