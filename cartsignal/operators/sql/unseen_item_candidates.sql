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
),
clean AS (
  SELECT * FROM valid
  WHERE user_id NOT IN (SELECT user_id FROM removed_users) AND sku_id NOT IN (SELECT sku_id FROM removed_skus)
),
touched AS (
  SELECT DISTINCT user_id, sku_id FROM clean
  WHERE cate = 8 AND time >= TIMESTAMP '2016-03-10 00:00:00' AND time < TIMESTAMP '2016-04-11 00:00:00'
),
audience AS (SELECT sku_id, count(*) AS users FROM touched GROUP BY sku_id),
follow AS (
  SELECT a.sku_id AS a, b.sku_id AS b, count(*) / any_value(s.users) AS share
  FROM touched a JOIN touched b USING (user_id) JOIN audience s ON s.sku_id = a.sku_id
  WHERE a.sku_id <> b.sku_id GROUP BY a.sku_id, b.sku_id
),
scored AS (
  SELECT t.user_id, f.b AS sku_id, round(sum(f.share), 6) AS score FROM touched t JOIN follow f ON f.a = t.sku_id
  WHERE f.b IN (SELECT sku_id FROM products)
    AND NOT EXISTS (SELECT 1 FROM touched x WHERE x.user_id = t.user_id AND x.sku_id = f.b)
  GROUP BY t.user_id, f.b
)
SELECT user_id, sku_id, score, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, sku_id) AS INTEGER) AS rank
FROM scored WHERE score > 0
QUALIFY rank <= 10
