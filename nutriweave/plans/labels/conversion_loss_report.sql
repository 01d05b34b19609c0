WITH cells AS (
  SELECT
    fdc_id,
    unnest(['serving_size', 'modified_date', 'available_date', 'discontinued_date']) AS column_name,
    unnest([r.serving_size, r.modified_date, r.available_date, r.discontinued_date]) AS raw_value,
    unnest([
      c.serving_size IS NULL,
      c.modified_date IS NULL,
      c.available_date IS NULL,
      c.discontinued_date IS NULL
    ]) AS became_null
  FROM branded_food r
  JOIN ${clean_branded_food} c USING (fdc_id)
)
SELECT column_name, raw_value, count(*) AS row_cnt, min(fdc_id) AS first_fdc_id
FROM cells
WHERE raw_value <> '' AND became_null
GROUP BY ALL
