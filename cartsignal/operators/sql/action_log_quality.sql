WITH n AS (SELECT count(*) AS rows FROM actions),
checks AS (
  SELECT 'null_user' AS "check", count(*) FILTER (WHERE user_id IS NULL) AS flagged FROM actions
  UNION ALL SELECT 'null_sku', count(*) FILTER (WHERE sku_id IS NULL) FROM actions
  UNION ALL SELECT 'null_time', count(*) FILTER (WHERE time IS NULL) FROM actions
  UNION ALL SELECT 'type_out_of_range', count(*) FILTER (WHERE type IS NULL OR type NOT BETWEEN 1 AND 6) FROM actions
  UNION ALL SELECT 'time_before_2016', count(*) FILTER (WHERE time < TIMESTAMP '2016-01-01 00:00:00') FROM actions
  UNION ALL SELECT 'click_without_module', count(*) FILTER (WHERE type = 6 AND model_id IS NULL) FROM actions
  UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
    SELECT count(*) AS c FROM actions GROUP BY user_id, sku_id, time, model_id, type, cate, brand)
  UNION ALL SELECT 'user_not_listed', count(*) FROM actions a
    WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = a.user_id)
  UNION ALL SELECT 'sku_multi_category', count(*) FROM actions
    WHERE sku_id IN (SELECT sku_id FROM actions WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING count(DISTINCT cate) > 1)
)
SELECT "check", CAST(flagged AS BIGINT) AS flagged, rows FROM checks, n
