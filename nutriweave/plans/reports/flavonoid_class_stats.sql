WITH classes AS (
  SELECT
    coalesce(min(f.flavonoid_class), '(Total)') AS flavonoid_class,
    count(*) AS row_cnt,
    ((sum(amount) * 100000)::BIGINT // count(*) * 0.00001)::DECIMAL(14, 4) AS avg_amount_mg,
    min(amount) AS min_amount_mg,
    max(amount) AS max_amount_mg
  FROM ${measured_flavonoid_facts} f
  GROUP BY lower(strip_accents(rtrim(f.flavonoid_class, ' ')))
)
SELECT row_number() OVER (ORDER BY avg_amount_mg DESC, flavonoid_class)::INTEGER AS place, *
FROM classes
