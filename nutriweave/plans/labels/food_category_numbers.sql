SELECT
  fdc_id,
  try_cast(regexp_extract(f.food_category_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS food_category_id
FROM food f
