WITH RECURSIVE identified AS (
  SELECT *
  FROM (
    SELECT
      fdc_id,
      unnest([
        [ltrim(regexp_replace(gtin_upc, '[^0-9]', '', 'g'), '0')],
        [lower(trim(brand_owner, ' ')), lower(trim(material_code, ' '))]
      ]) AS identifier
    FROM branded_food
  )
  WHERE identifier[1] <> '' AND identifier[-1] <> ''
),
pairs AS (SELECT fdc_id, min(fdc_id) OVER (PARTITION BY identifier) AS first_id FROM identified),
links (one, other) AS (SELECT fdc_id, first_id FROM pairs UNION SELECT first_id, fdc_id FROM pairs),
connected (fdc_id, relative) AS (
  SELECT fdc_id, fdc_id FROM branded_food
  UNION
  SELECT other, relative FROM connected JOIN links ON one = fdc_id WHERE other > relative
)
SELECT fdc_id, min(relative) AS product_id, count(*) OVER (PARTITION BY min(relative)) AS labels
FROM connected
GROUP BY fdc_id
