-- First day offset at which a cohort's running 35-day revenue reaches its spend.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), od AS (
  SELECT user_id, CAST(timezone('UTC', order_date) AS DATE) AS od, revenue FROM orders_table
), cohorts AS (
  SELECT DISTINCT week, country, channel FROM conv
), offsets AS (SELECT range AS k FROM range(35)),
daily AS (
  SELECT c.week, c.country, c.channel, CAST(o.od - c.d AS INTEGER) AS k, SUM(o.revenue) AS rev
  FROM conv c JOIN od o ON o.user_id = c.user_id AND o.od BETWEEN c.d AND c.d + 34
  GROUP BY c.week, c.country, c.channel, CAST(o.od - c.d AS INTEGER)
), curve AS (
  SELECT g.week, g.country, g.channel, x.k,
         CAST(COALESCE((SELECT SUM(dl.rev) FROM daily dl
                        WHERE dl.week IS NOT DISTINCT FROM g.week AND dl.country IS NOT DISTINCT FROM g.country
                          AND dl.channel IS NOT DISTINCT FROM g.channel AND dl.k <= x.k), 0) AS DOUBLE) AS cum
  FROM cohorts g CROSS JOIN offsets x
), s AS (
  SELECT week, country, channel, CAST(SUM(spend) AS DOUBLE) AS s FROM spend_table GROUP BY week, country, channel
)
SELECT c.week, c.country, c.channel, MAX(s.s) AS cohort_spend,
       MAX(CASE WHEN c.k = 34 THEN c.cum END) AS revenue_35d,
       CAST(MIN(CASE WHEN s.s IS NOT NULL AND c.cum >= s.s THEN c.k END) AS INTEGER) AS payback_day
FROM curve c LEFT JOIN s ON c.week = s.week AND c.country = s.country AND c.channel = s.channel
GROUP BY c.week, c.country, c.channel
