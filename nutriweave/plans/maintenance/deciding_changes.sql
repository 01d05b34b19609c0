SELECT *
FROM food_changes
WHERE fdc_id IS NOT NULL AND change_type IN ('upsert', 'delete')
QUALIFY
  row_number() OVER (PARTITION BY fdc_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
