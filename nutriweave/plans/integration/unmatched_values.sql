SELECT v.*, 'No matching food_code in survey_fndds_food (version mismatch)' AS unmatch_reason
FROM flavval v
ANTI JOIN survey_fndds_food USING (food_code)
