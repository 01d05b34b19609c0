SELECT count(*) AS conflicts
FROM ${pending_facts}
SEMI JOIN food_nutrient USING (fdc_id, nutrient_id)
