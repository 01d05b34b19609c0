SELECT * FROM food
UNION ALL
SELECT m.* EXCLUDE (last_change_id) FROM ${merge_food_changes} m ANTI JOIN food USING (fdc_id)
