-- Distinct orders inside any 35-day window of the (user, cohort)'s conversion rows.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), od AS (
  SELECT order_id, user_id, CAST(timezone('UTC', order_date) AS DATE) AS od FROM orders_table
)
SELECT c.user_id, c.week, c.country, c.channel, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders_5w
FROM conv c LEFT JOIN od o ON o.user_id = c.user_id AND o.od BETWEEN c.d AND c.d + 34
GROUP BY c.user_id, c.week, c.country, c.channel
