SELECT 'food' AS table_name, fdc_id AS row_key, fdc_id FROM food
UNION ALL SELECT 'survey_fndds_food', fdc_id, fdc_id FROM survey_fndds_food
UNION ALL SELECT 'sr_legacy_food', fdc_id, fdc_id FROM sr_legacy_food
UNION ALL SELECT 'branded_food', fdc_id, fdc_id FROM branded_food
UNION ALL SELECT 'food_nutrient', id, fdc_id FROM food_nutrient
