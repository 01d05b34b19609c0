WITH added AS ${numbered_pending_facts},
entries AS (SELECT id AS nutrient_id, is_flavonoid FROM ${extended_dictionary})
SELECT
  (SELECT count(*) FROM food_nutrient) AS rows_before,
  (SELECT count(*) FROM ${integrated_facts}) AS rows_after,
  (SELECT min(id) FROM added) AS first_id,
  (SELECT max(id) FROM added) AS last_id,
  (SELECT count(DISTINCT fdc_id) FROM added) AS foods,
  (SELECT count(DISTINCT nutrient_id) FROM added) AS compounds,
  amounts.*,
  (SELECT count(*) FROM added ANTI JOIN food USING (fdc_id)) AS orphan_food,
  (SELECT count(*) FROM added ANTI JOIN entries USING (nutrient_id)) AS orphan_nutrient,
  (SELECT count(*) FROM added JOIN entries USING (nutrient_id) WHERE is_flavonoid = 1)
    AS flagged_rows,
  (
    SELECT count(*)
    FROM (SELECT fdc_id, nutrient_id FROM added GROUP BY ALL HAVING count(nutrient_id) > 1)
  ) AS repeated_pairs
FROM ${pending_amount_summary} amounts
