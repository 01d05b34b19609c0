SELECT sum((COLUMNS(* EXCLUDE (id, fdc_id, nutrient_id)) IS NULL)::INTEGER)::BIGINT
FROM food_nutrient
