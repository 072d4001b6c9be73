WITH c AS (
  SELECT sku_id, count(*) FILTER (WHERE type = 1) AS n1, count(*) FILTER (WHERE type = 2) AS n2, count(*) FILTER (WHERE type = 3) AS n3, count(*) FILTER (WHERE type = 4) AS n4, count(*) FILTER (WHERE type = 5) AS n5, count(*) FILTER (WHERE type = 6) AS n6
  FROM actions WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND time IS NOT NULL AND time >= TIMESTAMP '2016-03-10 00:00:00' AND time < TIMESTAMP '2016-04-11 00:00:00' GROUP BY sku_id
)
SELECT sku_id, n1 AS product_action_1, n2 AS product_action_2, n3 AS product_action_3, n4 AS product_action_4, n5 AS product_action_5, n6 AS product_action_6, n1 + n2 + n3 + n4 + n5 + n6 AS product_action_all FROM c
