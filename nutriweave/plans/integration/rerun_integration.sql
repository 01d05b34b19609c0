WITH flavonoids AS (SELECT id AS nutrient_id FROM ${extended_dictionary} WHERE is_flavonoid = 1),
kept AS (
  SELECT id, fdc_id, nutrient_id, amount FROM food_nutrient ANTI JOIN flavonoids USING (nutrient_id)
)
SELECT * FROM kept
UNION ALL
SELECT
  (SELECT coalesce(max(id), 0) FROM kept)
    + row_number() OVER (ORDER BY fdc_id, nutrient_id, amount NULLS FIRST),
  p.*
FROM ${pending_facts} p
SEMI JOIN flavonoids USING (nutrient_id)
