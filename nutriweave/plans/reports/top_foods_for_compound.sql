SELECT
  row_number() OVER (ORDER BY amount DESC NULLS LAST, fdc_id)::INTEGER AS place,
  fdc_id,
  description,
  amount
FROM ${integrated_facts}
JOIN food USING (fdc_id)
WHERE nutrient_id = 710
QUALIFY place <= 5
