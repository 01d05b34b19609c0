WITH texts (side, id, description) AS (
  SELECT 'retired', food_code, main_food_description
  FROM mainfooddesc ANTI JOIN survey_fndds_food USING (food_code)
  UNION ALL
  SELECT 'current', fdc_id, description FROM food SEMI JOIN survey_fndds_food USING (fdc_id)
),
words AS (
  SELECT *, count(*) OVER (PARTITION BY side, id) AS size
  FROM (
    SELECT DISTINCT side, id, lower(unnest(regexp_extract_all(description, '[\pL\pN]+'))) AS word
    FROM texts
  )
)
SELECT r.id AS food_code, c.id AS fdc_id, count(*) / (r.size + c.size - count(*)) AS similarity
FROM words r
JOIN words c USING (word)
WHERE r.side = 'retired' AND c.side = 'current'
GROUP BY r.id, c.id, r.size, c.size
HAVING 10 * count(*) >= 7 * (r.size + c.size - count(*))
