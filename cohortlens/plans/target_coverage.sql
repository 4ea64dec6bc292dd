-- Per conversion week: users summed over its cohorts, the part in planned cohorts, and their ratio.
WITH conv AS (SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table),
u AS (SELECT week, country, channel, COUNT(DISTINCT user_id) AS n FROM conv WHERE week IS NOT NULL GROUP BY week, country, channel),
p AS (
  SELECT u.*, EXISTS (SELECT 1 FROM targets_table t WHERE t.week = u.week AND t.country = u.country AND t.channel = u.channel) AS planned
  FROM u
)
SELECT week, CAST(SUM(n) AS BIGINT) AS converted_users, CAST(COALESCE(SUM(n) FILTER (WHERE planned), 0) AS BIGINT) AS planned_users,
       CAST(COALESCE(SUM(n) FILTER (WHERE planned), 0) AS DOUBLE) / NULLIF(CAST(SUM(n) AS DOUBLE), 0) AS coverage
FROM p GROUP BY week
