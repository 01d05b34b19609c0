SELECT *
FROM ${facts_without_negative_amounts}
WHERE fdc_id IN (SELECT fdc_id FROM food) AND nutrient_id IN (SELECT id FROM nutrient)
