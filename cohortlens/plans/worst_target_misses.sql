-- The 50 target rows with the most negative conversions variance.
WITH conv AS (SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table),
ca AS (SELECT week, country, channel, COUNT(DISTINCT user_id) AS n FROM conv GROUP BY week, country, channel),
att AS (
  SELECT t.week, t.country, t.channel, COALESCE(ca.n, 0) AS actual, t.target_conversions,
         COALESCE(ca.n, 0) - t.target_conversions AS variance
  FROM targets_table t LEFT JOIN ca ON t.week = ca.week AND t.country = ca.country AND t.channel = ca.channel
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY variance, week, country, channel) AS INTEGER) AS shortfall_rank,
       week, country, channel, CAST(actual AS BIGINT) AS actual_conversions, target_conversions,
       CAST(variance AS BIGINT) AS conversions_variance
FROM att WHERE variance < 0 ORDER BY shortfall_rank LIMIT 50
