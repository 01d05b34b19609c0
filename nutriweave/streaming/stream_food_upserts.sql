SELECT
  fdc_id,
  CASE WHEN change_type = 'upsert'
    THEN COLUMNS(['data_type', 'description', 'food_category_id', 'publication_date'])
  END,
  change_type = 'delete' AS deleted,
  change_id AS last_change_id
FROM ${deciding_changes}
