WITH {feature_events},
o AS (SELECT user_id, date_diff('day', DATE '2016-04-11', CAST(time AS DATE)) AS off FROM ev WHERE type = 4)
SELECT user_id, round(avg(off), 6) AS aver_time, round(stddev_samp(off), 6) AS var_time,
  CAST(min(off) AS BIGINT) AS min_time, CAST(max(off) AS BIGINT) AS max_time
FROM o GROUP BY user_id
