SELECT count(DISTINCT COLUMNS(*)) FROM flavval
