SELECT fdc_id, nutrient_id, amount FROM food_nutrient
UNION ALL
SELECT * FROM ${pending_facts}
