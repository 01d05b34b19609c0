WITH targets AS (
  SELECT *
  FROM (
    SELECT DISTINCT old_code AS food_code, ndb_number, fdc_id
    FROM code_successors
    JOIN sr_legacy_food USING (ndb_number)
  )
  QUALIFY count(*) OVER (PARTITION BY food_code) = 1
)
SELECT
  food_code,
  ndb_number,
  fdc_id,
  nutrient_code AS nutrient_id,
  nutrient_value::DECIMAL(14, 4) AS amount
FROM ${unmatched_values}
JOIN targets USING (food_code)
