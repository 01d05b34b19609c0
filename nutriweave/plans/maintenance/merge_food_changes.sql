WITH deciding AS ${deciding_changes}
SELECT food.*, NULL::BIGINT AS last_change_id FROM food ANTI JOIN deciding USING (fdc_id)
UNION ALL
SELECT fdc_id, data_type, description, food_category_id, publication_date, change_id
FROM deciding
WHERE change_type = 'upsert'
