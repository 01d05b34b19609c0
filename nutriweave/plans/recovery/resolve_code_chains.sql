WITH RECURSIVE links AS (
  SELECT DISTINCT old_code, new_code
  FROM code_successors
  ANTI JOIN survey_fndds_food ON food_code = old_code
  WHERE new_code IS NOT NULL
),
walks (food_code, code, visited) AS (
  SELECT food_code, food_code, [food_code]
  FROM mainfooddesc ANTI JOIN survey_fndds_food USING (food_code)
  UNION ALL
  SELECT food_code, new_code, list_append(visited, new_code)
  FROM walks
  JOIN links ON old_code = code
  WHERE NOT list_contains(visited, new_code)
),
reached AS (
  SELECT
    w.food_code,
    count(DISTINCT b.food_code) AS targets,
    min(b.food_code) AS target,
    min(len(visited) - 1) FILTER (b.food_code IS NOT NULL) AS fewest
  FROM walks w
  LEFT JOIN survey_fndds_food b ON b.food_code = w.code
  GROUP BY w.food_code
)
SELECT
  food_code,
  CASE targets WHEN 0 THEN 'unresolved' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
  targets,
  CASE WHEN targets = 1 THEN target END AS current_code,
  CASE WHEN targets = 1 THEN fewest::INTEGER END AS hops
FROM reached
