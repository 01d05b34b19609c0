SELECT
  fdc_id,
  row_number() OVER (
    PARTITION BY fdc_id ORDER BY is_flavonoid, amount DESC NULLS LAST, nutrient_id
  )::INTEGER AS place,
  * EXCLUDE (fdc_id)
FROM ${named_facts}
WHERE fdc_id IS NOT NULL
