WITH {feature_events}
SELECT sku_id, count(*) AS events_approx FROM ev GROUP BY sku_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM ev)
