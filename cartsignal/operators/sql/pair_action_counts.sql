WITH {feature_events}
SELECT user_id, sku_id,
  count(*) FILTER (WHERE type = 1) AS action_1, count(*) FILTER (WHERE type = 2) AS action_2,
  count(*) FILTER (WHERE type = 3) AS action_3, count(*) FILTER (WHERE type = 4) AS action_4,
  count(*) FILTER (WHERE type = 5) AS action_5, count(*) FILTER (WHERE type = 6) AS action_6
FROM ev GROUP BY user_id, sku_id
