WITH sizes AS (
  SELECT
    (SELECT count(*) FROM flavval) AS staged_rows,
    (SELECT count(*) FROM ${pending_facts}) AS matched_rows,
    (SELECT count(*) FROM ${unmatched_values}) AS unmatched_rows
)
SELECT *, matched_rows + unmatched_rows - staged_rows AS delta, delta = 0 AS conserved
FROM sizes
