-- Converted users, distinct window orders summed over users, and orders per user per cohort.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), od AS (
  SELECT order_id, user_id, CAST(timezone('UTC', order_date) AS DATE) AS od FROM orders_table
), per_user AS (
  SELECT c.user_id, c.week, c.country, c.channel, COUNT(DISTINCT o.order_id) AS n
  FROM conv c LEFT JOIN od o ON o.user_id = c.user_id AND o.od BETWEEN c.d AND c.d + 34
  GROUP BY c.user_id, c.week, c.country, c.channel
)
SELECT week, country, channel, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS converted_users,
       CAST(SUM(n) AS BIGINT) AS total_orders_5w,
       CAST(SUM(n) AS DOUBLE) / NULLIF(CAST(COUNT(DISTINCT user_id) AS DOUBLE), 0) AS avg_orders_per_user_5w
FROM per_user GROUP BY week, country, channel
