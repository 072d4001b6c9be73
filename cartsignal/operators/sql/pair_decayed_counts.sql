WITH {feature_events},
d AS (
  SELECT user_id, sku_id, type, pow(0.95, (epoch(TIMESTAMP '2016-04-11 00:00:00') - epoch(time)) / 86400.0) AS w
  FROM ev WHERE time >= TIMESTAMP '2016-04-04 00:00:00' AND time < TIMESTAMP '2016-04-11 00:00:00'
)
SELECT user_id, sku_id,
  round(sum(CASE WHEN type = 1 THEN w ELSE 0 END), 6) AS action_1,
  round(sum(CASE WHEN type = 2 THEN w ELSE 0 END), 6) AS action_2,
  round(sum(CASE WHEN type = 3 THEN w ELSE 0 END), 6) AS action_3,
  round(sum(CASE WHEN type = 4 THEN w ELSE 0 END), 6) AS action_4,
  round(sum(CASE WHEN type = 5 THEN w ELSE 0 END), 6) AS action_5,
  round(sum(CASE WHEN type = 6 THEN w ELSE 0 END), 6) AS action_6
FROM d GROUP BY user_id, sku_id
