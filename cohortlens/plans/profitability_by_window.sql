-- The 35-day cohort profitability repeated for windows of 7, 14, 21, 28 and 35 days.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), od AS (
  SELECT user_id, CAST(timezone('UTC', order_date) AS DATE) AS od, revenue FROM orders_table
), windows AS (SELECT * FROM (VALUES (7), (14), (21), (28), (35)) t(w)),
s AS (
  SELECT week, country, channel, SUM(spend) AS s FROM spend_table GROUP BY week, country, channel
), u AS (
  SELECT week, country, channel, COUNT(DISTINCT user_id) AS n FROM conv GROUP BY week, country, channel
), costs AS (
  SELECT u.week, u.country, u.channel, CAST(s.s AS DOUBLE) / NULLIF(CAST(u.n AS DOUBLE), 0) AS cpa
  FROM u JOIN s ON u.week = s.week AND u.country = s.country AND u.channel = s.channel
), row_rev AS (
  SELECT w.w, c.user_id, c.d, c.week, c.country, c.channel,
         (SELECT COALESCE(SUM(o.revenue), 0) FROM od o
          WHERE o.user_id = c.user_id AND o.od >= c.d AND o.od <= c.d + (w.w - 1)) AS rev
  FROM conv c CROSS JOIN windows w
), g AS (
  SELECT w, user_id, d, week, country, channel, SUM(rev) AS rev FROM row_rev GROUP BY w, user_id, d, week, country, channel
), up AS (
  SELECT g.*, c.cpa, CAST(g.rev AS DOUBLE) - c.cpa AS profit
  FROM g LEFT JOIN costs c ON g.week = c.week AND g.country = c.country AND g.channel = c.channel
)
SELECT CAST(w AS INTEGER) AS window_days, week, country, channel,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS converted_users,
       CAST(COUNT(*) FILTER (WHERE cpa IS NOT NULL) AS BIGINT) AS users_with_cpa,
       CAST(COUNT(*) FILTER (WHERE profit >= 0) AS BIGINT) AS profitable_users,
       CAST(COUNT(*) FILTER (WHERE profit >= 0) AS DOUBLE) / NULLIF(CAST(COUNT(*) FILTER (WHERE cpa IS NOT NULL) AS DOUBLE), 0)
         AS pct_profitable_users,
       CAST(SUM(rev) AS DOUBLE) AS total_window_revenue,
       CASE WHEN COUNT(*) FILTER (WHERE cpa IS NOT NULL) > 0 THEN SUM(profit) END AS total_window_profit
FROM up GROUP BY w, week, country, channel
