SELECT
  nutrient_id,
  count(*) AS row_cnt,
  count(DISTINCT fdc_id) AS foods,
  count(*) - count(amount) AS null_amounts,
  min(amount) AS min_amount,
  max(amount) AS max_amount,
  ((sum(amount) * 100000)::BIGINT // nullif(count(amount), 0) * 0.00001)::DECIMAL(14, 4)
    AS avg_amount,
  -- The lower middle of the negated amounts is the upper middle of the amounts.
  ((quantile_disc(amount, 0.5) - quantile_disc(-amount, 0.5)) * 0.5)::DECIMAL(14, 4)
    AS median_amount
FROM food_nutrient
GROUP BY nutrient_id
