SELECT min(b.brand_owner) AS brand_owner, count(*) AS row_cnt
FROM branded_food b
GROUP BY lower(strip_accents(rtrim(b.brand_owner, ' ')))
