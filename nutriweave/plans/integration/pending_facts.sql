SELECT b.fdc_id, v.nutrient_code AS nutrient_id, v.nutrient_value::DECIMAL(14, 4) AS amount
FROM flavval v
JOIN survey_fndds_food b USING (food_code)
