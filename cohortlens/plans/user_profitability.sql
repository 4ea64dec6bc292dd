-- Per (user, conversion day, cohort): 35-day revenue, cohort cost per user, profit and break-even flag.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), od AS (
  SELECT user_id, CAST(timezone('UTC', order_date) AS DATE) AS od, revenue FROM orders_table
), row_rev AS (
  SELECT c.user_id, c.d, c.week, c.country, c.channel,
         (SELECT COALESCE(SUM(o.revenue), 0) FROM od o
          WHERE o.user_id = c.user_id AND o.od BETWEEN c.d AND c.d + 34) AS rev
  FROM conv c
), g AS (
  SELECT user_id, d, week, country, channel, SUM(rev) AS rev FROM row_rev GROUP BY user_id, d, week, country, channel
), s AS (
  SELECT week, country, channel, SUM(spend) AS s FROM spend_table GROUP BY week, country, channel
), u AS (
  SELECT week, country, channel, COUNT(DISTINCT user_id) AS n FROM conv GROUP BY week, country, channel
), costs AS (
  SELECT u.week, u.country, u.channel, CAST(s.s AS DOUBLE) / NULLIF(CAST(u.n AS DOUBLE), 0) AS cpa
  FROM u JOIN s ON u.week = s.week AND u.country = s.country AND u.channel = s.channel
)
SELECT g.user_id, g.d AS conversion_day, g.week, g.country, g.channel, CAST(g.rev AS DOUBLE) AS revenue_5w, c.cpa,
       CAST(g.rev AS DOUBLE) - c.cpa AS profit_5w,
       CASE WHEN c.cpa IS NULL THEN NULL WHEN CAST(g.rev AS DOUBLE) - c.cpa >= 0 THEN 1 ELSE 0 END AS is_profitable
FROM g LEFT JOIN costs c ON g.week = c.week AND g.country = c.country AND g.channel = c.channel
