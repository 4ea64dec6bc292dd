-- Share of a cohort's users with an order in week i (0..4) after one of their conversion days.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table WHERE user_id IS NOT NULL), od AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', order_date) AS DATE) AS od FROM orders_table
), cohorts AS (
  SELECT week, country, channel, COUNT(DISTINCT user_id) AS users FROM conv GROUP BY week, country, channel
), weeks AS (SELECT range AS i FROM range(5)),
active AS (
  SELECT c.week, c.country, c.channel, w.i, COUNT(DISTINCT c.user_id) AS n
  FROM conv c CROSS JOIN weeks w
  JOIN od o ON o.user_id = c.user_id AND o.od BETWEEN c.d + CAST(7 * w.i AS INTEGER) AND c.d + CAST(7 * w.i + 6 AS INTEGER)
  GROUP BY c.week, c.country, c.channel, w.i
)
SELECT g.week, g.country, g.channel, CAST(w.i AS INTEGER) AS week_index, CAST(g.users AS BIGINT) AS converted_users,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS active_users,
       CAST(COALESCE(a.n, 0) AS DOUBLE) / g.users AS retention
FROM cohorts g CROSS JOIN weeks w
LEFT JOIN active a ON a.week IS NOT DISTINCT FROM g.week AND a.country IS NOT DISTINCT FROM g.country
  AND a.channel IS NOT DISTINCT FROM g.channel AND a.i = w.i
