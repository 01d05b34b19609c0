WITH compared AS (
  SELECT
    *,
    CASE table_name
      WHEN 'flavval' THEN (SELECT count(*) FROM mainfooddesc) * (SELECT count(*) FROM flavdesc)
      ELSE (SELECT count(*) FROM food WHERE data_type = table_name)
    END AS expected_cnt
  FROM ${loaded_table_sizes}
  WHERE table_name IN ('branded_food', 'survey_fndds_food', 'sr_legacy_food', 'flavval')
)
SELECT *, row_cnt - expected_cnt AS delta, row_cnt = expected_cnt AS ok
FROM compared
