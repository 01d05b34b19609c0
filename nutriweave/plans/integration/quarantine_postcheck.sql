SELECT *
FROM ${staged_row_balance}
POSITIONAL JOIN (
  SELECT
    count(DISTINCT food_code) AS codes,
    count(DISTINCT nutrient_code) AS compounds,
    count(*) - count(nutrient_value) AS null_values,
    min(nutrient_value) AS min_value,
    max(nutrient_value) AS max_value,
    ((sum(nutrient_value) * 100000)::BIGINT // nullif(count(nutrient_value), 0) * 0.00001)
      ::DECIMAL(10, 4) AS avg_value
  FROM ${unmatched_values}
)
