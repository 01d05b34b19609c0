WITH codes AS (
  SELECT food_code, count(*) AS foods, CASE WHEN count(*) = 1 THEN min(fdc_id) END AS fdc_id
  FROM survey_fndds_food
  GROUP BY food_code
)
SELECT
  v.food_code,
  v.nutrient_code,
  v.nutrient_value,
  c.fdc_id,
  CASE
    WHEN v.food_code IS NULL OR v.nutrient_code IS NULL THEN 'missing_key'
    WHEN c.foods IS NULL THEN 'no_match'
    WHEN c.foods > 1 THEN 'ambiguous_code'
    WHEN c.fdc_id NOT IN (SELECT fdc_id FROM food) THEN 'unknown_food'
    WHEN v.nutrient_code NOT IN (SELECT nutrient_code FROM flavdesc) THEN 'unknown_compound'
    WHEN count(*) OVER (PARTITION BY v.food_code, v.nutrient_code) > 1 THEN 'repeated_pair'
    WHEN EXISTS (FROM food_nutrient f WHERE f.fdc_id = c.fdc_id AND f.nutrient_id = v.nutrient_code)
      THEN 'already_present'
    ELSE 'integrated'
  END AS outcome
FROM flavval v
LEFT JOIN codes c USING (food_code)
