-- 35-day revenue per (user, conversion day, cohort); k identical rows give k times the revenue.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), od AS (
  SELECT user_id, CAST(timezone('UTC', order_date) AS DATE) AS od, revenue FROM orders_table
), row_rev AS (
  SELECT c.user_id, c.d, c.week, c.country, c.channel,
         (SELECT COALESCE(SUM(o.revenue), 0) FROM od o
          WHERE o.user_id = c.user_id AND o.od BETWEEN c.d AND c.d + 34) AS rev
  FROM conv c
)
SELECT user_id, d AS conversion_day, week, country, channel, CAST(SUM(rev) AS DOUBLE) AS revenue_5w
FROM row_rev GROUP BY user_id, d, week, country, channel
