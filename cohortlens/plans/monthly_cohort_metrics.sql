-- Monthly cohorts: distinct users, 35-day revenue over all rows and distinct 35-day orders.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('month', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS month, country, channel FROM conversion_table), od AS (
  SELECT order_id, user_id, CAST(timezone('UTC', order_date) AS DATE) AS od, revenue FROM orders_table
), rev AS (
  SELECT c.month, c.country, c.channel,
         SUM((SELECT COALESCE(SUM(o.revenue), 0) FROM od o
              WHERE o.user_id = c.user_id AND o.od BETWEEN c.d AND c.d + 34)) AS rev,
         COUNT(DISTINCT c.user_id) AS users
  FROM conv c GROUP BY c.month, c.country, c.channel
), ords AS (
  SELECT c.month, c.country, c.channel, COUNT(DISTINCT (o.user_id, o.order_id)) AS n
  FROM conv c JOIN od o ON o.user_id = c.user_id AND o.od BETWEEN c.d AND c.d + 34
  GROUP BY c.month, c.country, c.channel
)
SELECT r.month, r.country, r.channel, CAST(r.users AS BIGINT) AS users, CAST(r.rev AS DOUBLE) AS window_revenue,
       CAST(COALESCE(o.n, 0) AS BIGINT) AS window_orders
FROM rev r LEFT JOIN ords o ON o.month IS NOT DISTINCT FROM r.month AND o.country IS NOT DISTINCT FROM r.country
  AND o.channel IS NOT DISTINCT FROM r.channel
