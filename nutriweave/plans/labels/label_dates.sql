WITH dates AS ${spelled_dates}
SELECT
  fdc_id, m.spelled AS modified_date, a.spelled AS available_date, d.spelled AS discontinued_date
FROM branded_food b
LEFT JOIN dates m ON m.raw_value = b.modified_date
LEFT JOIN dates a ON a.raw_value = b.available_date
LEFT JOIN dates d ON d.raw_value = b.discontinued_date
