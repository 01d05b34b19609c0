WITH classes AS (
  SELECT
    nutrient_code,
    min(d.flavonoid_class) OVER (PARTITION BY lower(strip_accents(rtrim(d.flavonoid_class, ' '))))
      AS flavonoid_class
  FROM flavdesc d
  WHERE nutrient_code < 7000 AND trim(d.flavonoid_class, ' ') <> ''
),
amounts AS (
  SELECT flavonoid_class, fdc_id, sum(value)::DECIMAL(20, 4) AS class_amount
  FROM ${survey_food_values}
  JOIN classes USING (nutrient_code)
  GROUP BY ALL
)
SELECT
  flavonoid_class,
  row_number() OVER (PARTITION BY flavonoid_class ORDER BY class_amount DESC, fdc_id)::INTEGER
    AS place,
  fdc_id,
  description,
  class_amount
FROM amounts
JOIN food USING (fdc_id)
WHERE class_amount > 0
QUALIFY place <= 10
