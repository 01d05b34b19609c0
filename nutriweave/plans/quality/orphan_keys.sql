WITH orphans (child_table, child_column, missing_key) AS (
  SELECT 'survey_fndds_food', 'fdc_id', fdc_id FROM survey_fndds_food ANTI JOIN food USING (fdc_id)
  UNION ALL
  SELECT 'sr_legacy_food', 'fdc_id', fdc_id FROM sr_legacy_food ANTI JOIN food USING (fdc_id)
  UNION ALL
  SELECT 'branded_food', 'fdc_id', fdc_id FROM branded_food ANTI JOIN food USING (fdc_id)
  UNION ALL
  SELECT 'food_nutrient', 'fdc_id', fdc_id FROM food_nutrient ANTI JOIN food USING (fdc_id)
  UNION ALL
  SELECT 'food_nutrient', 'nutrient_id', nutrient_id
  FROM food_nutrient ANTI JOIN nutrient ON nutrient.id = nutrient_id
  UNION ALL
  SELECT 'flavval', 'nutrient_code', nutrient_code
  FROM flavval ANTI JOIN flavdesc USING (nutrient_code)
  UNION ALL
  SELECT 'flavval', 'food_code', food_code FROM flavval ANTI JOIN mainfooddesc USING (food_code)
)
SELECT child_table, child_column, missing_key, count(*) AS row_cnt
FROM orphans
GROUP BY ALL
