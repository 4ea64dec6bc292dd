-- Lifetime against 35-day revenue over the same conversion rows of each converted cohort.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), od AS (
  SELECT user_id, CAST(timezone('UTC', order_date) AS DATE) AS od, revenue FROM orders_table
), row_rev AS (
  SELECT c.week, c.country, c.channel,
         (SELECT COALESCE(SUM(o.revenue), 0) FROM od o WHERE o.user_id = c.user_id) AS life,
         (SELECT COALESCE(SUM(o.revenue), 0) FROM od o
          WHERE o.user_id = c.user_id AND o.od BETWEEN c.d AND c.d + 34) AS win
  FROM conv c
), agg AS (
  SELECT week, country, channel, SUM(life) AS life, SUM(win) AS win FROM row_rev GROUP BY week, country, channel
)
SELECT week, country, channel, CAST(life AS DOUBLE) AS lifetime_revenue, CAST(win AS DOUBLE) AS window_revenue,
       CAST(life - win AS DOUBLE) AS outside_window,
       CAST(win AS DOUBLE) / NULLIF(CAST(life AS DOUBLE), 0) AS window_share
FROM agg
