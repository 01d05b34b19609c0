SELECT *
FROM ${extended_dictionary}
WHERE is_flavonoid = 0 OR NOT EXISTS (
  FROM flavdesc
  WHERE flavonoid_description IS NULL OR nutrient_code IN (SELECT id FROM nutrient)
)
