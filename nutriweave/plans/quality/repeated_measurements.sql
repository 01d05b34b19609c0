SELECT key_1 AS fdc_id, key_2 AS nutrient_id, row_cnt
FROM ${duplicate_natural_keys}
WHERE table_name = 'food_nutrient'
