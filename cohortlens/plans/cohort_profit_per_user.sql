-- Lifetime revenue of a cohort's users (times their rows) less its spend, per distinct user.
WITH conv AS (SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), life AS (
  SELECT user_id, SUM(revenue) AS r FROM orders_table GROUP BY user_id
), per_user AS (
  SELECT c.week, c.country, c.channel, c.user_id, COUNT(*) * COALESCE(MAX(l.r), 0) AS rev
  FROM conv c LEFT JOIN life l ON l.user_id = c.user_id
  WHERE c.user_id IS NOT NULL
  GROUP BY c.week, c.country, c.channel, c.user_id
), s AS (
  SELECT week, country, channel, SUM(spend) AS s FROM spend_table GROUP BY week, country, channel
), agg AS (
  SELECT week, country, channel, COUNT(*) AS users, SUM(rev) AS rev FROM per_user GROUP BY week, country, channel
)
SELECT a.week, a.country, a.channel, CAST(a.users AS BIGINT) AS users, CAST(a.rev AS DOUBLE) AS total_revenue,
       CAST(COALESCE(s.s, 0) AS DOUBLE) AS cohort_spend,
       (CAST(a.rev AS DOUBLE) - CAST(COALESCE(s.s, 0) AS DOUBLE)) / a.users AS profit_per_user
FROM agg a LEFT JOIN s ON a.week = s.week AND a.country = s.country AND a.channel = s.channel
