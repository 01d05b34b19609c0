WITH all_rows AS ${rows_with_a_food},
requests AS (
  SELECT fdc_id, arg_max(new_fdc_id, change_id) AS new_id
  FROM food_changes
  SEMI JOIN food USING (fdc_id)
  WHERE change_type = 'renumber' AND new_fdc_id IS NOT NULL
  GROUP BY fdc_id
),
accepted AS (
  SELECT requests.*
  FROM requests
  ANTI JOIN all_rows ON all_rows.fdc_id = new_id
  QUALIFY count(*) OVER (PARTITION BY new_id) = 1
)
SELECT table_name, row_key, coalesce(new_id, all_rows.fdc_id) AS fdc_id
FROM all_rows
LEFT JOIN accepted USING (fdc_id)
