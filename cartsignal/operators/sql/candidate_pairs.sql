WITH valid AS (
  SELECT * FROM actions WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND time IS NOT NULL
),
early AS (SELECT * FROM valid WHERE time < TIMESTAMP '2016-04-11 00:00:00'),
removed_users AS (
  SELECT user_id FROM early GROUP BY user_id
  HAVING count(*) >= 2500 AND count(*) FILTER (WHERE type = 4) = 0
     AND min(time) < TIMESTAMP '2016-04-07 00:00:00'
),
removed_skus AS (
  SELECT sku_id FROM early GROUP BY sku_id HAVING count(*) >= 5000 AND count(*) FILTER (WHERE type = 4) = 0
)
SELECT user_id, sku_id, count(*) AS n_events FROM valid
WHERE time >= TIMESTAMP '2016-03-10 00:00:00' AND time < TIMESTAMP '2016-04-11 00:00:00' AND cate = 8
  AND user_id NOT IN (SELECT user_id FROM removed_users) AND sku_id NOT IN (SELECT sku_id FROM removed_skus)
GROUP BY user_id, sku_id
