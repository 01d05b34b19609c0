WITH withdrawn AS (
  SELECT fdc_id FROM food_changes SEMI JOIN food USING (fdc_id) WHERE change_type = 'delete'
)
SELECT r.* FROM ${rows_with_a_food} r ANTI JOIN withdrawn USING (fdc_id)
