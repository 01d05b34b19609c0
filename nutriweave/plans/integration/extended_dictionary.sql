SELECT *, 0::TINYINT AS is_flavonoid, NULL::VARCHAR AS flavonoid_class FROM nutrient
UNION ALL
SELECT c.* FROM ${compounds_as_nutrients} c ANTI JOIN nutrient USING (id)
