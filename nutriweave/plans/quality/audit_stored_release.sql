WITH entries (destination, food_key, nutrient_id, amount, is_due) AS (
  SELECT 'fact', fdc_id, nutrient_id, amount, false FROM next_food_nutrient
  UNION ALL
  SELECT 'fact', fdc_id, nutrient_code, nutrient_value, true
  FROM next_flavval JOIN survey_fndds_food USING (food_code)
  UNION ALL
  SELECT 'quarantine', food_code, nutrient_code, nutrient_value, false FROM next_unmatched_flavonoid
  UNION ALL
  SELECT 'quarantine', food_code, nutrient_code, nutrient_value, true
  FROM next_flavval ANTI JOIN survey_fndds_food USING (food_code)
),
counts AS (
  SELECT
    destination,
    food_key,
    nutrient_id,
    amount,
    count(*) FILTER (is_due) AS due_rows,
    count(*) FILTER (NOT is_due) AS stored_rows
  FROM entries
  GROUP BY ALL
)
SELECT *, CASE WHEN stored_rows < due_rows THEN 'missing' ELSE 'surplus' END AS finding
FROM counts
WHERE due_rows <> stored_rows AND (
  destination = 'quarantine' OR due_rows > 0 OR nutrient_id IN (SELECT nutrient_code FROM flavdesc)
)
