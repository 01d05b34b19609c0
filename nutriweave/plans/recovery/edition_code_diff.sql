SELECT
  food_code,
  CASE WHEN m.food_code IS NULL THEN 'added' WHEN foods IS NULL THEN 'retired' ELSE 'shared' END
    AS status,
  main_food_description AS old_description,
  coalesce(foods, 0) AS current_foods
FROM mainfooddesc m
FULL JOIN (
  SELECT food_code, count(*) AS foods FROM survey_fndds_food WHERE food_code IS NOT NULL GROUP BY 1
) USING (food_code)
