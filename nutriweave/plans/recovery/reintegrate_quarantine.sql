WITH targets AS (
  SELECT old_code AS food_code, count(DISTINCT fdc_id) AS foods, min(fdc_id) AS target
  FROM code_successors
  JOIN survey_fndds_food b ON b.food_code = new_code
  GROUP BY old_code
)
SELECT
  food_code,
  nutrient_code,
  nutrient_value,
  CASE WHEN foods = 1 THEN target END AS fdc_id,
  CASE WHEN foods = 1 THEN 'recovered' WHEN foods > 1 THEN 'ambiguous' ELSE 'no_successor' END
    AS outcome
FROM ${unmatched_values}
LEFT JOIN targets USING (food_code)
