WITH {feature_events},
marked AS (
  SELECT *, CASE WHEN time <= lag(time) OVER u + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM clean
  WINDOW u AS (PARTITION BY user_id ORDER BY time)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS events, count(DISTINCT sku_id) AS items,
  count(*) FILTER (WHERE type = 2) AS carts, count(*) FILTER (WHERE type = 4) AS orders
FROM numbered GROUP BY user_id, session
