WITH {feature_events},
pairs AS (SELECT DISTINCT user_id, sku_id FROM ev)
SELECT p.user_id, p.sku_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.sku_id = p.sku_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 1 DAY AS TIMESTAMP)) THEN 1 END AS new_ui, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.sku_id = p.sku_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 2 DAY AS TIMESTAMP)) THEN 1 END AS new_ui_2_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.sku_id = p.sku_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 3 DAY AS TIMESTAMP)) THEN 1 END AS new_ui_3_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.sku_id = p.sku_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 4 DAY AS TIMESTAMP)) THEN 1 END AS new_ui_4_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.sku_id = p.sku_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 5 DAY AS TIMESTAMP)) THEN 1 END AS new_ui_5_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.sku_id = p.sku_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 6 DAY AS TIMESTAMP)) THEN 1 END AS new_ui_6_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.sku_id = p.sku_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 7 DAY AS TIMESTAMP)) THEN 1 END AS new_ui_7_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.sku_id = p.sku_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 8 DAY AS TIMESTAMP)) THEN 1 END AS new_ui_8_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.sku_id = p.sku_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 9 DAY AS TIMESTAMP)) THEN 1 END AS new_ui_9_days_before,
  CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 1 DAY AS TIMESTAMP)) THEN 1 END AS new_user, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 2 DAY AS TIMESTAMP)) THEN 1 END AS new_user_2_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 3 DAY AS TIMESTAMP)) THEN 1 END AS new_user_3_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 4 DAY AS TIMESTAMP)) THEN 1 END AS new_user_4_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 5 DAY AS TIMESTAMP)) THEN 1 END AS new_user_5_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 6 DAY AS TIMESTAMP)) THEN 1 END AS new_user_6_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 7 DAY AS TIMESTAMP)) THEN 1 END AS new_user_7_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 8 DAY AS TIMESTAMP)) THEN 1 END AS new_user_8_days_before, CASE WHEN NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 9 DAY AS TIMESTAMP)) THEN 1 END AS new_user_9_days_before
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = p.user_id AND e.sku_id = p.sku_id AND e.time < CAST(DATE '2016-04-11' - INTERVAL 9 DAY AS TIMESTAMP))
