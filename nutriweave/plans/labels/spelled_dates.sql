-- Each text in the label date columns with the day that it spells, if any.
WITH texts AS (
  SELECT DISTINCT unnest([modified_date, available_date, discontinued_date]) AS raw_value
  FROM branded_food
),
shaped AS (
  SELECT
    raw_value,
    trim(raw_value, ' ') AS bare,
    regexp_full_match(bare, '\d{4}-\d\d?-\d\d?') AS is_iso,
    CASE
      WHEN is_iso THEN try_strptime(bare, '%Y-%m-%d')
      WHEN regexp_full_match(bare, '\d{4}-\d\d?-\d\d? \d\d:\d\d:\d\d')
        THEN try_strptime(bare, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(bare, '\d{4}/\d\d?/\d\d?') THEN try_strptime(bare, '%Y/%m/%d')
      WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}') THEN try_strptime(bare, '%m/%d/%Y')
      WHEN regexp_full_match(bare, '\d{8}') THEN try_strptime(bare, '%Y%m%d')
    END::DATE AS spelled
  FROM texts
)
SELECT raw_value, is_iso, spelled FROM shaped WHERE year(spelled) > 0
