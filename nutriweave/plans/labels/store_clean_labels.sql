SELECT * FROM ${clean_branded_food}
