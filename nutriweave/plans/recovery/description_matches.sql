-- Unmatched codes and the foods described like them, but for case, accents and outer spaces.
SELECT
  m.food_code,
  m.main_food_description,
  f.fdc_id,
  f.data_type,
  f.fdc_id IN (SELECT fdc_id FROM survey_fndds_food) AS is_current,
  m.main_food_description = f.description AS identical,
  lower(strip_accents(rtrim(m.main_food_description, ' ')))
    = lower(strip_accents(rtrim(f.description, ' '))) AS same_indent
FROM ${unmatched_codes}
JOIN mainfooddesc m USING (food_code)
JOIN food f
  ON lower(strip_accents(trim(m.main_food_description, ' ')))
    = lower(strip_accents(trim(f.description, ' ')))
WHERE trim(f.description, ' ') <> ''
