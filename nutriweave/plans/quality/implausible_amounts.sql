WITH graded AS (
  SELECT
    f.id,
    fdc_id,
    nutrient_id,
    amount,
    unnest([
      CASE WHEN amount < 0 THEN 'negative' END,
      CASE
        WHEN amount > CASE upper(trim(unit_name, ' '))
          WHEN 'G' THEN 100 WHEN 'MG' THEN 100000 WHEN 'UG' THEN 100000000 END
        THEN 'over_100_g'
      END,
      CASE WHEN amount < min_val OR amount > max_val THEN 'outside_range' END
    ]) AS problem
  FROM food_nutrient f
  LEFT JOIN nutrient ON nutrient.id = nutrient_id
)
SELECT * FROM graded WHERE problem IS NOT NULL
