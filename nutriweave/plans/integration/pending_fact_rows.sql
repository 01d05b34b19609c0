SELECT * FROM food_nutrient WHERE false
UNION ALL BY NAME
SELECT * FROM ${pending_facts}
