SELECT c.user_id, c.sku_id, max(c.time) AS carted_at
FROM actions c
WHERE c.type = 2 AND c.user_id IS NOT NULL AND c.sku_id IS NOT NULL AND c.time IS NOT NULL
GROUP BY c.user_id, c.sku_id
HAVING NOT EXISTS (
  SELECT 1 FROM actions o
  WHERE o.user_id = c.user_id AND o.sku_id = c.sku_id AND o.type IN (3, 4) AND o.time >= max(c.time)
)
