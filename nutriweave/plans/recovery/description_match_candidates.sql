SELECT food_code, fdc_id, data_type, identical, count(*) OVER (PARTITION BY food_code) AS candidates
FROM ${description_matches}
