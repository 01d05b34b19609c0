SELECT
  nutrient_code AS id,
  flavonoid_description AS nutrient_name,
  CASE WHEN trim(unit, ' ') <> '' THEN unit ELSE 'mg' END AS unit_name,
  NULL::DECIMAL(6, 1) AS nutrient_nbr,
  NULL::DECIMAL(8, 2) AS rank_val,
  1::TINYINT AS is_flavonoid,
  CASE WHEN trim(flavonoid_class, ' ') <> '' THEN flavonoid_class END AS flavonoid_class
FROM flavdesc
