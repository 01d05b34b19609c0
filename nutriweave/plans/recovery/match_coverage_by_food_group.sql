WITH graded AS (
  SELECT food_code, NOT EXISTS (FROM survey_fndds_food b WHERE b.food_code = v.food_code) AS missed
  FROM flavval v
)
SELECT
  food_code // 1000000 AS food_group,
  count(*) AS staged_rows,
  count(*) FILTER (missed) AS unmatched_rows,
  count(DISTINCT food_code) AS codes,
  count(DISTINCT food_code) FILTER (missed) AS unmatched_codes,
  (unmatched_rows * 100000 // staged_rows * 0.001)::DECIMAL(5, 2) AS unmatched_pct
FROM graded
GROUP BY food_group
