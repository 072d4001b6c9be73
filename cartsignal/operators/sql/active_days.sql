WITH {feature_events},
p AS (SELECT user_id, sku_id, count(DISTINCT CAST(time AS DATE)) AS ui_active_days FROM ev GROUP BY user_id, sku_id),
u AS (SELECT user_id, count(DISTINCT CAST(time AS DATE)) AS user_active_days FROM ev GROUP BY user_id),
uc AS (SELECT user_id, count(DISTINCT CAST(time AS DATE)) AS user_cate_active_days FROM ev WHERE cate = 8 GROUP BY user_id)
SELECT p.user_id, p.sku_id, p.ui_active_days, u.user_active_days, uc.user_cate_active_days
FROM p JOIN u USING (user_id) JOIN uc USING (user_id)
