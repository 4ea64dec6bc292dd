-- Each cohort's share of the distinct converted users of its week and country.
WITH conv AS (SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), u AS (
  SELECT week, country, channel, COUNT(DISTINCT user_id) AS users FROM conv GROUP BY week, country, channel
), p AS (
  SELECT week, country, SUM(users) AS peer FROM u GROUP BY week, country
)
SELECT u.week, u.country, u.channel, CAST(u.users AS BIGINT) AS users, CAST(p.peer AS BIGINT) AS peer_users,
       CAST(u.users AS DOUBLE) / NULLIF(CAST(p.peer AS DOUBLE), 0) AS user_share
FROM u JOIN p ON u.week IS NOT DISTINCT FROM p.week AND u.country IS NOT DISTINCT FROM p.country
