WITH coded AS (
  SELECT ltrim(regexp_replace(gtin_upc, '[^0-9]', '', 'g'), '0') AS barcode, fdc_id, brand_owner
  FROM branded_food
)
SELECT
  barcode, count(*) OVER (PARTITION BY barcode) AS labels, fdc_id, publication_date, brand_owner
FROM coded
LEFT JOIN food USING (fdc_id)
WHERE barcode <> ''
QUALIFY 1 = row_number() OVER (
  PARTITION BY barcode ORDER BY publication_date DESC NULLS LAST, fdc_id DESC
)
