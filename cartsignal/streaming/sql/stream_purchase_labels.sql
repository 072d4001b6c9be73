SELECT user_id, sku_id, min(time) AS first_order_time FROM actions
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND time IS NOT NULL AND type = 4 AND time >= TIMESTAMP '2016-04-11 00:00:00' AND time < TIMESTAMP '2016-04-16 00:00:00'
  AND sku_id IN (SELECT sku_id FROM products)
GROUP BY user_id, sku_id
