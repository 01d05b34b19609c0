WITH cells (table_name, column_name, value) AS (
  SELECT 'food', name, value
  FROM (SELECT data_type, description, food_category_id FROM food)
  UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'branded_food', name, value
  FROM branded_food UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (fdc_id))))
),
declared AS (
  SELECT 'food' AS table_name, column_name, column_type FROM (DESCRIBE food)
  UNION ALL
  SELECT 'branded_food', column_name, column_type FROM (DESCRIBE branded_food)
)
SELECT
  d.table_name,
  d.column_name,
  count(c.column_name) - count(value) AS null_cnt,
  count(*) FILTER (value = '') AS empty_cnt,
  count(DISTINCT nullif(value, '')) AS distinct_cnt,
  max(length(nullif(value, '')))::INTEGER AS max_length,
  count(*) FILTER (regexp_full_match(value, '[0-9]+')) AS digits_cnt,
  count(*) FILTER (NOT regexp_full_match(value, '[0-9]*')) AS other_cnt,
  count(*) FILTER (regexp_matches(value, '[^[:ascii:]]')) AS non_ascii_cnt
FROM declared d
LEFT JOIN cells c USING (table_name, column_name)
WHERE column_type = 'VARCHAR'
GROUP BY d.table_name, d.column_name
