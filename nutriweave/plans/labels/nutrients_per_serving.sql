SELECT
  id,
  fdc_id,
  nutrient_id,
  s.serving_size,
  (amount::DECIMAL(24, 4) * s.serving_size * 0.01)::DECIMAL(20, 4) AS amount_per_serving
FROM food_nutrient
JOIN branded_food USING (fdc_id)
JOIN ${label_serving_sizes} s USING (fdc_id)
WHERE amount IS NOT NULL
  AND s.serving_size > 0
  AND lower(trim(serving_size_unit, ' ')) IN ('g', 'grm', 'ml', 'mlt')
