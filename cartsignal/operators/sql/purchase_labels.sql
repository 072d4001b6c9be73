WITH {feature_events}
SELECT DISTINCT user_id, sku_id, CAST(1 AS INTEGER) AS label FROM clean
WHERE type = 4 AND time >= TIMESTAMP '2016-04-11 00:00:00' AND time < TIMESTAMP '2016-04-16 00:00:00'
  AND sku_id IN (SELECT sku_id FROM products)
