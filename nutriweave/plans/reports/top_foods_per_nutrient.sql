SELECT
  nutrient_id,
  row_number() OVER (PARTITION BY nutrient_id ORDER BY max(f.amount) DESC, fdc_id)::INTEGER
    AS place,
  fdc_id,
  description,
  max(f.amount) AS amount
FROM ${integrated_facts} f
JOIN food USING (fdc_id)
WHERE nutrient_id IS NOT NULL AND f.amount IS NOT NULL
GROUP BY nutrient_id, fdc_id, description
QUALIFY place <= 5
