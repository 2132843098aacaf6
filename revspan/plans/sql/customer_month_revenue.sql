SELECT * FROM cmr
