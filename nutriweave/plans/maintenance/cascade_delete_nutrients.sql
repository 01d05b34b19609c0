WITH withdrawn AS (
  SELECT id AS nutrient_id FROM nutrient
  WHERE id IN (SELECT nutrient_id FROM nutrient_changes WHERE change_type = 'delete')
),
all_rows AS (
  SELECT 'nutrient' AS table_name, id AS row_key, id AS nutrient_id FROM nutrient
  UNION ALL
  SELECT 'food_nutrient', id, nutrient_id FROM food_nutrient
)
SELECT * FROM all_rows ANTI JOIN withdrawn USING (nutrient_id)
