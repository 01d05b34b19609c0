SELECT
  fdc_id,
  description AS food_description,
  count(*) FILTER (is_flavonoid = 0) AS normal_nutrients,
  count(*) FILTER (is_flavonoid = 1) AS flavonoid_nutrients,
  count(*) AS total_rows
FROM ${named_facts}
JOIN food USING (fdc_id)
GROUP BY ALL
