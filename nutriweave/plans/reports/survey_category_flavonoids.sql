SELECT
  wweia_category_code,
  nutrient_code,
  count(*) AS foods,
  count(*) FILTER (value > 0) AS foods_with_content,
  ((sum(value) * 100000)::BIGINT // count(*) * 0.00001)::DECIMAL(10, 4) AS avg_value,
  max(value) AS max_value,
  first(fdc_id ORDER BY value DESC, fdc_id) AS top_fdc_id
FROM ${survey_food_values}
GROUP BY ALL
