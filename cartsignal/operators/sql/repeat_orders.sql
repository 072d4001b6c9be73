WITH {feature_events},
o AS (SELECT DISTINCT * FROM ev WHERE type = 4 AND cate = 8)
SELECT user_id, sku_id, count(*) - 1 AS repeat_buynum FROM o GROUP BY user_id, sku_id HAVING count(*) >= 2
