WITH {feature_events}
SELECT model_id, count(*) AS clicks FROM ev
WHERE type = 6 AND model_id IS NOT NULL
GROUP BY model_id HAVING count(*) >= 5000
