WITH keyed (table_name, key_1, key_2, value) AS (
  SELECT 'survey_fndds_food', food_code, NULL, fdc_id::VARCHAR
  FROM survey_fndds_food
  UNION ALL
  SELECT 'flavval', food_code, nutrient_code, nutrient_value::VARCHAR
  FROM flavval WHERE nutrient_code IS NOT NULL
  UNION ALL
  SELECT 'food_nutrient', fdc_id, nutrient_id, amount::VARCHAR
  FROM food_nutrient WHERE nutrient_id IS NOT NULL
)
SELECT table_name, key_1, key_2, count(*) AS row_cnt, count(DISTINCT value) AS distinct_values
FROM keyed
WHERE key_1 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
