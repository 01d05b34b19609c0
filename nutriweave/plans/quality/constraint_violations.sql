WITH records (table_name, row_key, record) AS (
  SELECT 'food', fdc_id, to_json(t) FROM food t
  UNION ALL SELECT 'nutrient', id, to_json(t) FROM nutrient t
  UNION ALL SELECT 'food_nutrient', id, to_json(t) FROM food_nutrient t
  UNION ALL SELECT 'survey_fndds_food', fdc_id, to_json(t) FROM survey_fndds_food t
  UNION ALL SELECT 'sr_legacy_food', fdc_id, to_json(t) FROM sr_legacy_food t
  UNION ALL SELECT 'branded_food', fdc_id, to_json(t) FROM branded_food t
  UNION ALL SELECT 'flavdesc', nutrient_code, to_json(t) FROM flavdesc t
  UNION ALL SELECT 'mainfooddesc', food_code, to_json(t) FROM mainfooddesc t
  UNION ALL SELECT 'flavval', food_code, to_json(t) FROM flavval t
),
-- These numbers are required, and run from 0 to the given maximum.
numbers (table_name, columns, maximum) AS (
  VALUES
    ('food', ['fdc_id'], 4294967295),
    ('nutrient', ['id'], 4294967295),
    ('food_nutrient', ['id'], 9223372036854775807),
    ('food_nutrient', ['fdc_id', 'nutrient_id'], 4294967295),
    ('survey_fndds_food', ['fdc_id', 'food_code'], 4294967295),
    ('survey_fndds_food', ['wweia_category_code'], 65535),
    ('sr_legacy_food', ['fdc_id', 'ndb_number'], 4294967295),
    ('branded_food', ['fdc_id'], 4294967295),
    ('flavdesc', ['nutrient_code'], 4294967295),
    ('mainfooddesc', ['food_code'], 4294967295),
    ('flavval', ['food_code', 'nutrient_code'], 4294967295)
),
others (table_name, columns, required, max_length) AS (
  VALUES
    ('food', ['data_type'], true, 40),
    ('food', ['description'], false, 500),
    ('food', ['food_category_id'], false, 80),
    ('food', ['publication_date'], true, NULL),
    ('nutrient', ['nutrient_name'], true, 255),
    ('nutrient', ['unit_name'], true, 20),
    ('food_nutrient', ['footnote'], false, 255),
    ('survey_fndds_food', ['start_date', 'end_date'], true, NULL),
    ('branded_food', ['serving_size_unit', 'data_source'], false, 10),
    ('branded_food', ['gtin_upc'], false, 20),
    ('branded_food', ['preparation_state_code'], false, 30),
    ('branded_food', ['package_weight', 'market_country', 'trade_channel', 'material_code'],
      false, 50),
    ('branded_food', ['branded_food_category'], false, 100),
    ('branded_food', ['brand_owner', 'brand_name', 'subbrand_name', 'not_a_significant_source_of',
      'household_serving_fulltext', 'short_description'], false, 255),
    ('flavdesc', ['flavonoid_description'], false, 100),
    ('flavdesc', ['flavonoid_class'], false, 50),
    ('flavdesc', ['tagname'], false, 20),
    ('flavdesc', ['unit'], false, 10),
    ('mainfooddesc', ['main_food_description'], false, 500)
),
limits AS (
  SELECT table_name, unnest(n.columns) AS column_name, true AS required, maximum FROM numbers n
  UNION ALL BY NAME
  SELECT table_name, unnest(o.columns) AS column_name, required, max_length FROM others o
),
cells AS (
  SELECT *, record ->> column_name AS value FROM records JOIN limits USING (table_name)
)
SELECT
  table_name,
  row_key,
  column_name,
  CASE
    WHEN required AND coalesce(value, '') = '' THEN 'required'
    WHEN length(value) > max_length THEN 'too_long'
    WHEN maximum IS NOT NULL AND try_cast(value AS BIGINT) NOT BETWEEN 0 AND maximum
      THEN 'out_of_range'
  END AS violation
FROM cells
WHERE violation IS NOT NULL
