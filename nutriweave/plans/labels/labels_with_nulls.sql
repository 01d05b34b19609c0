SELECT fdc_id, nullif(COLUMNS(* EXCLUDE (fdc_id)), '') FROM branded_food
