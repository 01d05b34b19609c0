WITH quoted AS (
  SELECT fdc_id AS label, '"' || replace(coalesce(COLUMNS(*)::VARCHAR, ''), '"', '""') || '"'
  FROM branded_food
)
SELECT label AS fdc_id, concat_ws(',', *COLUMNS(* EXCLUDE (label))) AS csv_record
FROM quoted
