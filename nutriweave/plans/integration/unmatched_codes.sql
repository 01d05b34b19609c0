SELECT food_code, count(*) AS row_cnt
FROM ${unmatched_values}
WHERE food_code IS NOT NULL
GROUP BY food_code
