WITH growth (table_name, row_cnt) AS (
  SELECT 'nutrient', count(*) FROM ${extended_dictionary} WHERE is_flavonoid = 1
  UNION ALL
  SELECT unnest(['food_nutrient', 'unmatched_flavonoid']), unnest([matched_rows, unmatched_rows])
  FROM ${staged_row_balance}
)
SELECT
  if(t.table_name IN ('flavdesc', 'mainfooddesc', 'flavval'), 'tmp_', '') || t.table_name
    AS table_name,
  sum(row_cnt)::BIGINT AS row_cnt
FROM (SELECT * FROM ${loaded_table_sizes} UNION ALL SELECT * FROM growth) t
GROUP BY t.table_name
