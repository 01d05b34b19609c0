SELECT food_code FROM mainfooddesc INTERSECT SELECT food_code FROM survey_fndds_food
