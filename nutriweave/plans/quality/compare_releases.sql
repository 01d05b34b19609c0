WITH facts AS (
  SELECT
    'food_nutrient' AS table_name,
    coalesce(o.id, n.id) AS key_1,
    NULL::BIGINT AS key_2,
    (o.id IS NOT NULL)::BIGINT AS old_rows,
    (n.id IS NOT NULL)::BIGINT AS new_rows,
    if(old_rows <> new_rows, '', concat_ws(
      ',',
      if(o.fdc_id IS DISTINCT FROM n.fdc_id, 'fdc_id', NULL),
      if(o.nutrient_id IS DISTINCT FROM n.nutrient_id, 'nutrient_id', NULL),
      if(o.amount IS DISTINCT FROM n.amount, 'amount', NULL),
      if(o.data_points IS DISTINCT FROM n.data_points, 'data_points', NULL),
      if(o.derivation_id IS DISTINCT FROM n.derivation_id, 'derivation_id', NULL),
      if(o.min_val IS DISTINCT FROM n.min_val, 'min_val', NULL),
      if(o.max_val IS DISTINCT FROM n.max_val, 'max_val', NULL),
      if(o.median_val IS DISTINCT FROM n.median_val, 'median_val', NULL),
      if(o.loq IS DISTINCT FROM n.loq, 'loq', NULL),
      if(o.footnote IS DISTINCT FROM n.footnote, 'footnote', NULL),
      if(o.min_year_acquired IS DISTINCT FROM n.min_year_acquired, 'min_year_acquired', NULL),
      if(o.percent_daily_value IS DISTINCT FROM n.percent_daily_value, 'percent_daily_value', NULL)
    )) AS changed_columns
  FROM food_nutrient o FULL JOIN next_food_nutrient n ON o.id = n.id
),
changed_pairs AS (
  SELECT food_code, nutrient_code FROM (FROM flavval EXCEPT ALL FROM next_flavval)
  UNION
  SELECT food_code, nutrient_code FROM (FROM next_flavval EXCEPT ALL FROM flavval)
),
differences AS (
  SELECT * FROM facts WHERE old_rows <> new_rows OR changed_columns <> ''
  UNION ALL
  SELECT 'unmatched_flavonoid', id, NULL, 0, 1, '' FROM next_unmatched_flavonoid
  UNION ALL
  SELECT 'flavval', v.food_code, v.nutrient_code, count(was), count(*) - count(was), ''
  FROM (SELECT *, 1 AS was FROM flavval UNION ALL SELECT *, NULL FROM next_flavval) v
  JOIN changed_pairs p
    ON v.food_code IS NOT DISTINCT FROM p.food_code
    AND v.nutrient_code IS NOT DISTINCT FROM p.nutrient_code
  GROUP BY v.food_code, v.nutrient_code
)
SELECT
  table_name,
  key_1,
  key_2,
  CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS status,
  old_rows,
  new_rows,
  changed_columns
FROM differences
