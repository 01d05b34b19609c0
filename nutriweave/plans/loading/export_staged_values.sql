SELECT * FROM flavval
