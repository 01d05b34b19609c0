WITH cells AS (
  SELECT food_code, unnest((SELECT list(nutrient_code) FROM flavdesc)) AS nutrient_code
  FROM (SELECT DISTINCT food_code FROM flavval)
),
matrix AS (
  SELECT food_code, list(value ORDER BY nutrient_code) AS amounts, count(value) AS measured
  FROM cells
  LEFT JOIN (
    SELECT food_code, nutrient_code, max(nutrient_value) AS value FROM flavval GROUP BY ALL
  ) USING (food_code, nutrient_code)
  GROUP BY food_code
)
SELECT
  fdc_id,
  food_code,
  coalesce(m.amounts, []) AS amounts,
  coalesce(m.measured, 0)::INTEGER AS measured
FROM survey_fndds_food
LEFT JOIN matrix m USING (food_code)
WHERE food_code IN (SELECT food_code FROM flavval)
