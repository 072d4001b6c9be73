WITH {feature_events},
daily AS (SELECT user_id, CAST(time AS DATE) AS day, count(*) AS n FROM ev GROUP BY user_id, CAST(time AS DATE)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, day ASC) AS rk,
    date_diff('day', day, DATE '2016-04-11') AS back
  FROM daily
)
SELECT user_id,
  CAST(max(back) FILTER (WHERE rk = 1) AS BIGINT) AS user_first_peak_time,
  max(n) FILTER (WHERE rk = 1) AS user_first_peak_action,
  CAST(coalesce(max(back) FILTER (WHERE rk = 2), 9999) AS BIGINT) AS user_second_peak_time,
  CAST(coalesce(max(n) FILTER (WHERE rk = 2), 9999) AS BIGINT) AS user_second_peak_action
FROM ranked GROUP BY user_id
