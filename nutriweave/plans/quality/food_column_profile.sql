WITH cells AS (
  SELECT column_name, value, CASE WHEN column_name = 'fdc_id' THEN value::BIGINT END AS number
  FROM (SELECT COLUMNS(*)::VARCHAR FROM food)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
  d.column_name,
  count(c.column_name) - count(nullif(value, '')) AS missing_cnt,
  coalesce(min(number)::VARCHAR, min(value)) AS min_value,
  coalesce(max(number)::VARCHAR, max(value)) AS max_value,
  max(length(value))::INTEGER AS max_length,
  count(*) FILTER (regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
    AS numeric_cnt
FROM (DESCRIBE food) d
LEFT JOIN cells c USING (column_name)
GROUP BY d.column_name
