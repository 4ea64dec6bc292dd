-- Running 35-day revenue of each converted cohort at every day offset 0..34.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), od AS (
  SELECT user_id, CAST(timezone('UTC', order_date) AS DATE) AS od, revenue FROM orders_table
), cohorts AS (
  SELECT week, country, channel, COUNT(DISTINCT user_id) AS users FROM conv GROUP BY week, country, channel
), offsets AS (SELECT range AS k FROM range(35)),
daily AS (
  SELECT c.week, c.country, c.channel, CAST(o.od - c.d AS INTEGER) AS k, SUM(o.revenue) AS rev
  FROM conv c JOIN od o ON o.user_id = c.user_id AND o.od BETWEEN c.d AND c.d + 34
  GROUP BY c.week, c.country, c.channel, CAST(o.od - c.d AS INTEGER)
)
SELECT g.week, g.country, g.channel, CAST(x.k AS INTEGER) AS day_offset,
       CAST(COALESCE((SELECT SUM(dl.rev) FROM daily dl
                      WHERE dl.week IS NOT DISTINCT FROM g.week AND dl.country IS NOT DISTINCT FROM g.country
                        AND dl.channel IS NOT DISTINCT FROM g.channel AND dl.k <= x.k), 0) AS DOUBLE) AS cumulative_revenue,
       CAST(g.users AS BIGINT) AS converted_users,
       CAST(COALESCE((SELECT SUM(dl.rev) FROM daily dl
                      WHERE dl.week IS NOT DISTINCT FROM g.week AND dl.country IS NOT DISTINCT FROM g.country
                        AND dl.channel IS NOT DISTINCT FROM g.channel AND dl.k <= x.k), 0) AS DOUBLE)
         / NULLIF(CAST(g.users AS DOUBLE), 0) AS revenue_per_user
FROM cohorts g CROSS JOIN offsets x
