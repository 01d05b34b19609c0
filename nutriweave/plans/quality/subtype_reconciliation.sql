WITH details (kind, fdc_id) AS (
  SELECT 'branded_food', fdc_id FROM branded_food
  UNION ALL SELECT 'survey_fndds_food', fdc_id FROM survey_fndds_food
  UNION ALL SELECT 'sr_legacy_food', fdc_id FROM sr_legacy_food
),
foods AS (SELECT lower(strip_accents(rtrim(data_type, ' '))) AS kind, fdc_id FROM food),
paired AS (
  SELECT kind, f.fdc_id AS food_id, d.fdc_id AS detail_id
  FROM foods f FULL JOIN details d USING (kind, fdc_id)
)
SELECT
  kind AS data_type,
  count(food_id) AS food_cnt,
  count(detail_id) AS detail_cnt,
  count(detail_id) - count(food_id) AS delta,
  count(food_id) FILTER (detail_id IS NULL) AS foods_without_detail,
  count(detail_id) FILTER (food_id IS NULL) AS details_without_food
FROM (VALUES ('branded_food'), ('survey_fndds_food'), ('sr_legacy_food')) kinds (kind)
LEFT JOIN paired USING (kind)
GROUP BY kind
