WITH {feature_events},
daily AS (SELECT sku_id, CAST(time AS DATE) AS day, count(*) AS n FROM ev GROUP BY sku_id, CAST(time AS DATE)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY n DESC, day ASC) AS rk FROM daily)
SELECT sku_id, CAST(date_diff('day', day, DATE '2016-04-11') AS BIGINT) AS sku_peak_time, n AS sku_peak_action
FROM ranked WHERE rk = 1
