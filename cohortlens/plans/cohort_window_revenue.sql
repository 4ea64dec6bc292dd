-- Sum over a cohort's conversion rows of the revenue of the user's orders in the 35 days from the row's day.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), od AS (
  SELECT user_id, CAST(timezone('UTC', order_date) AS DATE) AS od, revenue FROM orders_table
), row_rev AS (
  SELECT c.week, c.country, c.channel,
         (SELECT COALESCE(SUM(o.revenue), 0) FROM od o
          WHERE o.user_id = c.user_id AND o.od BETWEEN c.d AND c.d + 34) AS rev
  FROM conv c
)
SELECT week, country, channel, CAST(SUM(rev) AS DOUBLE) AS total_5w_revenue
FROM row_rev GROUP BY week, country, channel
