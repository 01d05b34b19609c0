SELECT
  (SELECT count(*) FROM survey_fndds_food ANTI JOIN food USING (fdc_id)) AS orphan_survey_fndds,
  (SELECT count(*) FROM sr_legacy_food ANTI JOIN food USING (fdc_id)) AS orphan_sr_legacy,
  (SELECT count(*) FROM branded_food ANTI JOIN food USING (fdc_id)) AS orphan_branded,
  (SELECT count(*) FROM food_nutrient ANTI JOIN food USING (fdc_id)) AS orphan_fn_food,
  (SELECT count(*) FROM food_nutrient ANTI JOIN nutrient ON nutrient.id = nutrient_id)
    AS orphan_fn_nutrient
