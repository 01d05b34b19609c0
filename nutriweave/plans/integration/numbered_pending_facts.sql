SELECT
  (SELECT coalesce(max(id), 0) FROM food_nutrient)
    + row_number() OVER (ORDER BY fdc_id, nutrient_id NULLS FIRST, amount NULLS FIRST) AS id,
  *
FROM ${pending_facts}
