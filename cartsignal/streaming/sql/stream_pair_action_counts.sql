SELECT user_id, sku_id, count(*) FILTER (WHERE type = 1) AS action_1, count(*) FILTER (WHERE type = 2) AS action_2, count(*) FILTER (WHERE type = 3) AS action_3, count(*) FILTER (WHERE type = 4) AS action_4, count(*) FILTER (WHERE type = 5) AS action_5, count(*) FILTER (WHERE type = 6) AS action_6
FROM actions WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND time IS NOT NULL AND time >= TIMESTAMP '2016-03-10 00:00:00' AND time < TIMESTAMP '2016-04-11 00:00:00' GROUP BY user_id, sku_id
