SELECT
  count(*) - count(amount) AS null_amounts,
  min(amount) AS min_amount,
  max(amount) AS max_amount,
  ((sum(amount) * 100000)::BIGINT // nullif(count(amount), 0) * 0.00001)::DECIMAL(14, 4)
    AS avg_amount
FROM ${pending_facts}
