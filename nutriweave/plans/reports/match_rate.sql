WITH counts AS (
  SELECT
    staged_rows AS total_flavval,
    (SELECT count(*) FROM ${named_facts} WHERE is_flavonoid = 1) AS matched_in_food_nutrient,
    unmatched_rows AS unmatched
  FROM ${staged_row_balance}
)
SELECT
  *,
  (unmatched * 100000 // nullif(total_flavval, 0) * 0.001)::DECIMAL(18, 2) AS unmatched_pct,
  (matched_in_food_nutrient * 100000 // nullif(total_flavval, 0) * 0.001)::DECIMAL(18, 2)
    AS matched_pct
FROM counts
