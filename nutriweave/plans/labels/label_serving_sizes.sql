SELECT
  fdc_id,
  CASE WHEN regexp_full_match(b.serving_size, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN try_cast(try_cast(trim(b.serving_size) AS DECIMAL(38, 20)) AS DECIMAL(8, 2))
  END AS serving_size
FROM branded_food b
