SELECT id, fdc_id, nutrient_id, amount FROM food_nutrient WHERE amount IS NULL OR amount >= 0
