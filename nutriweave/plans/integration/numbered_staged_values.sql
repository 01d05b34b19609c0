SELECT
  row_number() OVER (
    ORDER BY food_code NULLS FIRST, nutrient_code NULLS FIRST, start_date NULLS FIRST,
      end_date NULLS FIRST, nutrient_value NULLS FIRST
  ) AS id,
  *
FROM flavval
