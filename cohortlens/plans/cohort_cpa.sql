-- Converted users, matching spend and cost per user for every converted cohort.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), s AS (
  SELECT week, country, channel, SUM(spend) AS s FROM spend_table GROUP BY week, country, channel
), u AS (
  SELECT week, country, channel, COUNT(DISTINCT user_id) AS n FROM conv GROUP BY week, country, channel
)
SELECT u.week, u.country, u.channel, CAST(u.n AS BIGINT) AS converted_users, CAST(s.s AS DOUBLE) AS cohort_spend,
       CAST(s.s AS DOUBLE) / NULLIF(CAST(u.n AS DOUBLE), 0) AS cpa
FROM u LEFT JOIN s ON u.week = s.week AND u.country = s.country AND u.channel = s.channel
