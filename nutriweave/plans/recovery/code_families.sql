WITH RECURSIVE links (code, other) AS (
  SELECT old_code, new_code FROM code_successors
  UNION
  SELECT new_code, old_code FROM code_successors
),
connected (food_code, relative) AS (
  SELECT code, code FROM links WHERE code IS NOT NULL
  UNION
  SELECT other, relative FROM connected JOIN links ON code = food_code WHERE other > relative
),
members AS (SELECT food_code, min(relative) AS family_id FROM connected GROUP BY food_code)
SELECT
  *,
  count(*) OVER family AS family_size,
  count(*) FILTER (food_code IN (SELECT food_code FROM survey_fndds_food)) OVER family
    AS current_codes
FROM members
WINDOW family AS (PARTITION BY family_id)
