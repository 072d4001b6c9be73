WITH valid AS (
  SELECT * FROM actions WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND time IS NOT NULL
)
SELECT 'user' AS kind, user_id AS id, count(*) AS events,
       count(*) FILTER (WHERE type = 4) AS orders, min(time) AS first_time
FROM valid GROUP BY user_id
HAVING count(*) >= 2500 AND count(*) FILTER (WHERE type = 4) = 0
   AND min(time) < TIMESTAMP '2016-04-07 00:00:00'
UNION ALL
SELECT 'sku', sku_id, count(*), count(*) FILTER (WHERE type = 4), min(time)
FROM valid GROUP BY sku_id
HAVING count(*) >= 5000 AND count(*) FILTER (WHERE type = 4) = 0
