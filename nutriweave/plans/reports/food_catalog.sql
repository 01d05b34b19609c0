SELECT
  f.fdc_id,
  f.data_type,
  f.description,
  s.food_code,
  l.ndb_number,
  nullif(b.brand_owner, '') AS brand_owner,
  nullif(b.gtin_upc, '') AS gtin_upc,
  (SELECT count(*) FROM food_nutrient n WHERE n.fdc_id = f.fdc_id) AS fact_rows,
  (SELECT count(*) FROM flavval v WHERE v.food_code = s.food_code) AS flavonoid_rows
FROM food f
LEFT JOIN survey_fndds_food s USING (fdc_id)
LEFT JOIN sr_legacy_food l USING (fdc_id)
LEFT JOIN branded_food b USING (fdc_id)
