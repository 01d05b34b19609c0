SELECT 'food' AS table_name, count(*) AS row_cnt FROM food
UNION ALL SELECT 'nutrient', count(*) FROM nutrient
UNION ALL SELECT 'food_nutrient', count(*) FROM food_nutrient
UNION ALL SELECT 'survey_fndds_food', count(*) FROM survey_fndds_food
UNION ALL SELECT 'sr_legacy_food', count(*) FROM sr_legacy_food
UNION ALL SELECT 'branded_food', count(*) FROM branded_food
UNION ALL SELECT 'flavdesc', count(*) FROM flavdesc
UNION ALL SELECT 'mainfooddesc', count(*) FROM mainfooddesc
UNION ALL SELECT 'flavval', count(*) FROM flavval
