SELECT
  min(b.branded_food_category) AS branded_food_category,
  count(*) AS row_cnt,
  (count(*) * 10000 // (SELECT count(*) FROM branded_food) * 0.01)::DECIMAL(4, 1) AS share_pct
FROM branded_food b
GROUP BY lower(strip_accents(rtrim(b.branded_food_category, ' ')))
