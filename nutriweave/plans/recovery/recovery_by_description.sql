WITH matches AS (SELECT * FROM ${description_matches} WHERE is_current),
recovered (method, recovered_codes) AS (
  SELECT 'binary', count(DISTINCT food_code) FROM matches WHERE identical
  UNION ALL SELECT 'exact', count(DISTINCT food_code) FROM matches WHERE same_indent
  UNION ALL SELECT 'normalized', count(DISTINCT food_code) FROM matches
)
SELECT
  *,
  (recovered_codes * 1000000 // nullif(unmatched_codes, 0) * 0.0001)::DECIMAL(6, 3) AS recovered_pct
FROM (
  SELECT method, (SELECT count(*) FROM ${unmatched_codes}) AS unmatched_codes, recovered_codes
  FROM recovered
)
