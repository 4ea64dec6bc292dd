-- Per target row: distinct converted users against the conversion target.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table), ca AS (
  SELECT week, country, channel, COUNT(DISTINCT user_id) AS n FROM conv GROUP BY week, country, channel
)
SELECT t.week, t.country, t.channel, CAST(COALESCE(ca.n, 0) AS BIGINT) AS actual_conversions, t.target_conversions,
       CAST(COALESCE(ca.n, 0) - t.target_conversions AS BIGINT) AS conversions_variance,
       CAST(COALESCE(ca.n, 0) AS DOUBLE) / NULLIF(CAST(t.target_conversions AS DOUBLE), 0) AS conversions_attainment
FROM targets_table t
LEFT JOIN ca ON t.week = ca.week AND t.country = ca.country AND t.channel = ca.channel
