WITH cells AS (
  SELECT
    CASE WHEN EXISTS (FROM survey_fndds_food b WHERE b.food_code = v.food_code)
      THEN 'matched' ELSE 'unmatched' END AS side,
    food_code,
    nutrient_code
  FROM flavval v
  WHERE food_code IS NOT NULL
),
counted AS (
  SELECT
    side, nutrient_code, count(DISTINCT food_code) AS codes_present, count(food_code) AS row_cnt
  FROM (SELECT unnest(['matched', 'unmatched']) AS side, nutrient_code FROM flavdesc)
  LEFT JOIN cells USING (side, nutrient_code)
  GROUP BY ALL
)
SELECT
  side,
  nutrient_code,
  coalesce(codes, 0) AS side_codes,
  codes_present,
  side_codes - codes_present AS codes_missing,
  row_cnt,
  codes_missing = 0 AND row_cnt = side_codes AS complete
FROM counted
LEFT JOIN (SELECT side, count(DISTINCT food_code) AS codes FROM cells GROUP BY side) USING (side)
