SELECT l.* REPLACE (
  s.serving_size AS serving_size,
  d.modified_date AS modified_date,
  d.available_date AS available_date,
  d.discontinued_date AS discontinued_date
)
FROM ${labels_with_nulls} l
JOIN ${label_serving_sizes} s USING (fdc_id)
JOIN ${label_dates} d USING (fdc_id)
