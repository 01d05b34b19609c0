WITH kinds AS (
  SELECT min(food.data_type) AS data_type, count(*) AS row_cnt
  FROM food
  GROUP BY lower(strip_accents(rtrim(food.data_type, ' ')))
)
SELECT
  row_number() OVER (ORDER BY row_cnt DESC, data_type NULLS FIRST)::INTEGER AS place,
  *,
  (row_cnt * 10000 // (SELECT count(*) FROM food) * 0.01)::DECIMAL(4, 1) AS share_pct
FROM kinds
