WITH amounts AS (
  SELECT fdc_id, nutrient_id, max(amount) AS amount
  FROM food_nutrient
  WHERE amount IS NOT NULL AND nutrient_id IN (SELECT id FROM nutrient)
  GROUP BY ALL
)
SELECT
  nutrient_id,
  nutrient_code,
  count(*) AS foods,
  CASE WHEN min(amount) < max(amount) AND min(value) < max(value) THEN corr(amount, value) END
    AS correlation
FROM amounts
JOIN ${survey_food_values} USING (fdc_id)
WHERE nutrient_code IN (SELECT nutrient_code FROM flavdesc)
GROUP BY nutrient_id, nutrient_code
HAVING count(*) >= 2
