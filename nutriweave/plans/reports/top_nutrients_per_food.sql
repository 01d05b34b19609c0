SELECT
  fdc_id,
  row_number() OVER (PARTITION BY fdc_id ORDER BY amount DESC, nutrient_id)::INTEGER AS place,
  nutrient_id,
  nutrient_name,
  unit_name,
  amount
FROM food_nutrient
JOIN nutrient ON nutrient.id = nutrient_id
WHERE fdc_id IS NOT NULL AND amount IS NOT NULL
QUALIFY place <= 15
