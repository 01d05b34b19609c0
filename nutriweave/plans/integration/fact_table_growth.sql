WITH facts AS (
  SELECT id, nutrient_id, false AS added FROM food_nutrient
  UNION ALL
  SELECT id, nutrient_id, true FROM ${numbered_pending_facts}
)
SELECT
  count(*) FILTER (NOT added) AS rows_before,
  count(*) FILTER (NOT added AND is_flavonoid = 1) AS flagged_before,
  count(*) AS rows_after,
  count(*) FILTER (is_flavonoid = 1) AS flagged_after,
  count(*) FILTER (added) AS new_rows,
  min(facts.id) FILTER (added) AS first_id,
  max(facts.id) FILTER (added) AS last_id,
  flagged_after - flagged_before = new_rows AS all_new_flagged
FROM facts
LEFT JOIN ${extended_dictionary} d ON d.id = nutrient_id
