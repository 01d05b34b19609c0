WITH pieces AS (
  SELECT fdc_id, branded_food_category,
    unnest(regexp_split_to_array(ingredients, '[,;.()\[\]]')) AS piece
  FROM branded_food
  WHERE branded_food_category <> ''
),
counted AS (
  SELECT
    branded_food_category,
    lower(trim(regexp_replace(piece, '[ \t\r\n]+', ' ', 'g'), ' ')) AS ingredient,
    count(DISTINCT fdc_id) AS labels
  FROM pieces
  GROUP BY ALL
)
SELECT
  branded_food_category,
  row_number() OVER (PARTITION BY branded_food_category ORDER BY labels DESC, ingredient)::INTEGER
    AS place,
  ingredient,
  labels
FROM counted
WHERE ingredient <> ''
QUALIFY place <= 20
