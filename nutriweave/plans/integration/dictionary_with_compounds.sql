SELECT *
FROM ${extended_dictionary}
WHERE is_flavonoid = 0 OR NOT EXISTS (FROM flavdesc JOIN nutrient ON id = nutrient_code)
