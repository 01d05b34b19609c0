SELECT b.fdc_id, b.wweia_category_code, v.nutrient_code, max(v.nutrient_value) AS value
FROM survey_fndds_food b
JOIN flavval v USING (food_code)
WHERE v.nutrient_code IS NOT NULL AND v.nutrient_value IS NOT NULL
GROUP BY ALL
