SELECT DISTINCT food_code, main_food_description
FROM ${description_matches}
WHERE is_current AND same_indent
