-- Cleaned events of the default feature window [2016-03-10, 2016-04-11).
valid AS (
  SELECT * FROM actions WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND time IS NOT NULL
),
removed_users AS (
  SELECT user_id FROM valid GROUP BY user_id
  HAVING count(*) >= 2500 AND count(*) FILTER (WHERE type = 4) = 0
     AND min(time) < TIMESTAMP '2016-04-07 00:00:00'
),
removed_skus AS (
  SELECT sku_id FROM valid GROUP BY sku_id
  HAVING count(*) >= 5000 AND count(*) FILTER (WHERE type = 4) = 0
),
clean AS (
  SELECT v.* FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM removed_users r WHERE r.user_id = v.user_id)
    AND NOT EXISTS (SELECT 1 FROM removed_skus r WHERE r.sku_id = v.sku_id)
),
ev AS (
  SELECT * FROM clean
  WHERE time >= TIMESTAMP '2016-03-10 00:00:00' AND time < TIMESTAMP '2016-04-11 00:00:00'
)
