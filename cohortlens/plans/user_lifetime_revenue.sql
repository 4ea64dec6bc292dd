-- All-time revenue per (user, cohort) times the user's rows in the cohort; 0 without orders.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), rev AS (
  SELECT user_id, SUM(revenue) AS r FROM orders_table WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT c.user_id, c.week, c.country, c.channel, CAST(COALESCE(MAX(r.r), 0) * COUNT(*) AS DOUBLE) AS revenue
FROM conv c LEFT JOIN rev r ON r.user_id = c.user_id
GROUP BY c.user_id, c.week, c.country, c.channel
