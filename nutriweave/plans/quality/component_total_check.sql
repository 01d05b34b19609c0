SELECT
  fdc_id,
  max(amount) FILTER (nutrient_id = 7700) AS stored_total,
  (sum(amount) FILTER (nutrient_id <> 7700))::DECIMAL(25, 4) AS component_sum,
  (stored_total - component_sum)::DECIMAL(25, 4) AS difference,
  difference = 0 AS adds_up
FROM ${integrated_facts}
WHERE fdc_id IS NOT NULL AND nutrient_id IN (710, 711, 712, 7700)
GROUP BY fdc_id
