SELECT
  (SELECT count(*) FROM flavdesc) AS flavdesc_rows,
  (SELECT count(*) FROM mainfooddesc) AS mainfooddesc_rows,
  (SELECT count(*) FROM flavval) AS flavval_rows,
  (SELECT count(*) FROM flavdesc SEMI JOIN nutrient ON nutrient_code = id) AS id_conflicts,
  matched_rows,
  unmatched_rows,
  (SELECT count(DISTINCT nutrient_code) FROM flavval) AS measured_compounds,
  (SELECT count(*) FROM flavval ANTI JOIN flavdesc USING (nutrient_code)) AS orphan_rows,
  (SELECT count(*) FROM ${shared_codes}) AS shared_codes,
  (SELECT count(*) FROM ${duplicate_natural_keys} WHERE table_name = 'flavval') AS repeated_pairs
FROM ${staged_match_counts}
