SELECT
  fdc_id,
  row_number() OVER (
    PARTITION BY fdc_id
    ORDER BY
      amount DESC NULLS LAST,
      icu_sort_key(lower(strip_accents(rtrim(flavonoid_class, ' '))), 'en') NULLS FIRST,
      icu_sort_key(lower(strip_accents(rtrim(nutrient_name, ' '))), 'en') NULLS FIRST,
      nutrient_id
  )::INTEGER AS place,
  * EXCLUDE (fdc_id, is_flavonoid)
FROM ${named_facts}
WHERE fdc_id IS NOT NULL AND is_flavonoid = 1
