WITH {feature_events},
tw AS (
  SELECT 1 AS days, * FROM clean WHERE time >= TIMESTAMP '2016-04-11 00:00:00' - INTERVAL 1 DAY AND time < TIMESTAMP '2016-04-11 00:00:00'
  UNION ALL SELECT 3 AS days, * FROM clean WHERE time >= TIMESTAMP '2016-04-11 00:00:00' - INTERVAL 3 DAY AND time < TIMESTAMP '2016-04-11 00:00:00'
  UNION ALL SELECT 7 AS days, * FROM clean WHERE time >= TIMESTAMP '2016-04-11 00:00:00' - INTERVAL 7 DAY AND time < TIMESTAMP '2016-04-11 00:00:00'
  UNION ALL SELECT 30 AS days, * FROM clean WHERE time >= TIMESTAMP '2016-04-11 00:00:00' - INTERVAL 30 DAY AND time < TIMESTAMP '2016-04-11 00:00:00'
)
SELECT CAST(days AS INTEGER) AS days, user_id, sku_id,
  count(*) FILTER (WHERE type = 1) AS action_1, count(*) FILTER (WHERE type = 2) AS action_2, count(*) FILTER (WHERE type = 3) AS action_3, count(*) FILTER (WHERE type = 4) AS action_4, count(*) FILTER (WHERE type = 5) AS action_5, count(*) FILTER (WHERE type = 6) AS action_6
FROM tw GROUP BY days, user_id, sku_id
