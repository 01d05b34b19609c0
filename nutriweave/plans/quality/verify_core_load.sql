SELECT 'rows' AS section, table_name AS item, row_cnt AS cnt
FROM ${loaded_table_sizes}
WHERE table_name NOT IN ('flavdesc', 'mainfooddesc', 'flavval')
UNION ALL
SELECT 'orphans', item, cnt FROM ${orphan_counts} UNPIVOT (cnt FOR item IN (COLUMNS(*)))
UNION ALL
SELECT 'nulls', item, cnt
FROM ${fact_null_counts} UNPIVOT INCLUDE NULLS (cnt FOR item IN (COLUMNS(*)))
UNION ALL
SELECT 'data_type', data_type, row_cnt FROM ${food_type_shares}
