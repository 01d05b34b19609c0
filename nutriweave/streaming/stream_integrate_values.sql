SELECT 'fact' AS route, fdc_id, food_code, nutrient_code, nutrient_value, NULL AS unmatch_reason
FROM flavval
JOIN survey_fndds_food USING (food_code)
UNION ALL
SELECT 'quarantine', NULL, food_code, nutrient_code, nutrient_value, unmatch_reason
FROM ${unmatched_values}
