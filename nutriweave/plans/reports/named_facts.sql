SELECT f.fdc_id, f.nutrient_id, d.nutrient_name, d.unit_name, f.amount, d.is_flavonoid,
  d.flavonoid_class
FROM ${integrated_facts} f
JOIN ${extended_dictionary} d ON d.id = f.nutrient_id
