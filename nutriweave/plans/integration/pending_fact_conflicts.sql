SELECT fdc_id, nutrient_id, existing_rows, pending_rows, existing_amount, pending_amount
FROM (
  SELECT fdc_id, nutrient_id, count(*) AS existing_rows, max(amount) AS existing_amount
  FROM food_nutrient
  GROUP BY ALL
)
JOIN (
  SELECT fdc_id, nutrient_id, count(*) AS pending_rows, max(amount) AS pending_amount
  FROM ${pending_facts}
  GROUP BY ALL
) USING (fdc_id, nutrient_id)
