SELECT
  year(start_date)::INTEGER AS start_year,
  count(*) AS row_cnt,
  count(DISTINCT food_code) AS codes,
  sum(nutrient_value)::DECIMAL(28, 4) AS value_sum
FROM flavval
GROUP BY ALL
