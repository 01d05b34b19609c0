WITH pending AS ${pending_facts},
repeats AS ${duplicate_natural_keys},
checks (check_name, finding, blocking) AS (
  SELECT 'existing_pairs', conflicts, true FROM ${pending_conflict_count}
  UNION ALL
  SELECT 'unknown_food', count(*), true FROM pending ANTI JOIN food USING (fdc_id)
  UNION ALL
  SELECT 'unknown_nutrient', count(*), true
  FROM pending ANTI JOIN ${extended_dictionary} d ON nutrient_id = d.id
  UNION ALL
  SELECT 'repeated_staged_pairs', count(*), true FROM repeats WHERE table_name = 'flavval'
  UNION ALL
  SELECT 'repeated_bridge_codes', count(*), true FROM repeats WHERE table_name = 'survey_fndds_food'
  UNION ALL
  SELECT 'null_amounts', count(*), false FROM pending WHERE amount IS NULL
  UNION ALL
  SELECT 'pending_rows', count(*), false FROM pending
  UNION ALL
  SELECT 'rows_before', count(*), false FROM food_nutrient
)
SELECT *, NOT bool_or(blocking AND finding > 0) OVER () AS published
FROM checks
