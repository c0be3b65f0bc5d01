SELECT * FROM settled
