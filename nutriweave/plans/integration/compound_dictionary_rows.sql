SELECT * FROM ${compounds_as_nutrients}
