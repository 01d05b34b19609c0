SELECT
  (SELECT count(*) FROM flavval SEMI JOIN survey_fndds_food USING (food_code)) AS matched_rows,
  (SELECT count(*) FROM ${unmatched_values}) AS unmatched_rows
