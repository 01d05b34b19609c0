WITH typed AS (
  SELECT
    fdc_id,
    min(food.data_type) OVER (PARTITION BY lower(strip_accents(rtrim(food.data_type, ' '))))
      AS data_type
  FROM food
),
grid AS (
  SELECT data_type, unnest((SELECT list(id) FROM nutrient)) AS nutrient_id, foods
  FROM (SELECT data_type, count(*) AS foods FROM typed GROUP BY data_type)
),
measured AS (
  SELECT data_type, nutrient_id, count(DISTINCT fdc_id) AS foods
  FROM food_nutrient
  JOIN typed USING (fdc_id)
  WHERE amount IS NOT NULL
  GROUP BY ALL
)
SELECT
  g.*,
  coalesce(m.foods, 0) AS measured_foods,
  (measured_foods * 100000 // g.foods * 0.001)::DECIMAL(5, 2) AS coverage_pct
FROM grid g
LEFT JOIN measured m
  ON m.data_type IS NOT DISTINCT FROM g.data_type AND m.nutrient_id = g.nutrient_id
