SELECT
  row_number() OVER (ORDER BY row_cnt DESC, food_code)::INTEGER AS place,
  food_code,
  main_food_description,
  row_cnt
FROM ${unmatched_codes}
LEFT JOIN mainfooddesc USING (food_code)
QUALIFY place <= 10
