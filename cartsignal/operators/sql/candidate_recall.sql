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
bought AS (
  SELECT DISTINCT user_id, sku_id FROM clean
  WHERE type = 4 AND time >= TIMESTAMP '2016-04-11 00:00:00' AND time < TIMESTAMP '2016-04-16 00:00:00'
    AND sku_id IN (SELECT sku_id FROM products)
),
listed AS (
  SELECT DISTINCT days, user_id, sku_id FROM clean, (VALUES (1), (3), (7), (14), (32)) AS l(days)
  WHERE cate = 8 AND time < TIMESTAMP '2016-04-11 00:00:00' AND time >= TIMESTAMP '2016-04-11 00:00:00' - to_days(days)
),
counted AS (
  SELECT days,
    (SELECT count(*) FROM listed c WHERE c.days = l.days) AS candidates,
    (SELECT count(*) FROM bought) AS purchases,
    (SELECT count(*) FROM bought JOIN listed c USING (user_id, sku_id) WHERE c.days = l.days) AS found,
    (SELECT count(DISTINCT user_id) FROM bought) AS buyers,
    (SELECT count(DISTINCT user_id) FROM bought JOIN listed c USING (user_id) WHERE c.days = l.days) AS found_buyers
  FROM (VALUES (1), (3), (7), (14), (32)) AS l(days)
)
SELECT days, candidates, purchases, found, CASE WHEN purchases > 0 THEN found / purchases END AS recall, buyers, found_buyers
FROM counted
