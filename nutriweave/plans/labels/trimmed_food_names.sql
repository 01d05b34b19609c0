SELECT * REPLACE (
  nullif(regexp_replace(main_food_description, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    AS main_food_description
)
FROM mainfooddesc
