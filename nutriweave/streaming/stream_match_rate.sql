SELECT
  nutrient_code,
  count(*) AS staged_rows,
  count(*) FILTER (food_code IN (SELECT food_code FROM survey_fndds_food)) AS matched_rows,
  staged_rows - matched_rows AS unmatched_rows,
  (matched_rows * 100000 // staged_rows * 0.001)::DECIMAL(5, 2) AS matched_pct
FROM flavval
GROUP BY nutrient_code
