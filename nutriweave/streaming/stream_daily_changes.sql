SELECT
  make_timestamp(epoch_us(changed_at))::DATE AS change_day,
  change_type,
  count(DISTINCT change_id) AS change_cnt,
  count(DISTINCT change_id) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000)
    AS late_cnt
FROM food_changes
WHERE changed_at IS NOT NULL
GROUP BY ALL
