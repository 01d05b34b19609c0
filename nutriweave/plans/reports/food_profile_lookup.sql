SELECT * EXCLUDE (fdc_id) FROM ${all_food_profiles} WHERE fdc_id = 2707451
