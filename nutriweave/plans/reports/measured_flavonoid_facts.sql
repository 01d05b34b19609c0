SELECT fdc_id, nutrient_id, amount, flavonoid_class
FROM ${named_facts}
WHERE is_flavonoid = 1 AND amount IS NOT NULL
