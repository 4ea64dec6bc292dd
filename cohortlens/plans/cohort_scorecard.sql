-- One row per non-null cohort key seen in conversions, spend or targets, with headline results.
WITH conv AS (SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table),
c AS (SELECT week, country, channel, COUNT(DISTINCT user_id) AS users FROM conv GROUP BY week, country, channel),
s AS (SELECT week, country, channel, SUM(spend) AS s FROM spend_table GROUP BY week, country, channel),
t AS (SELECT week, country, channel, COUNT(*) AS n FROM targets_table GROUP BY week, country, channel),
keys AS (
  SELECT week, country, channel FROM c UNION SELECT week, country, channel FROM s UNION SELECT week, country, channel FROM t
), kept AS (SELECT * FROM keys WHERE week IS NOT NULL AND country IS NOT NULL AND channel IS NOT NULL),
pcp AS (SELECT * FROM ({{profitability_by_window}}) x WHERE window_days = 35),
cp AS (SELECT * FROM ({{channel_prioritization}}) y)
SELECT k.week, k.country, k.channel,
       c.week IS NOT NULL AS in_conversions, s.week IS NOT NULL AS in_spend, t.week IS NOT NULL AS in_targets,
       CAST(COALESCE(c.users, 0) AS BIGINT) AS actual_conversions,
       CAST(COALESCE(s.s, 0) AS DOUBLE) AS actual_spend,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS target_rows,
       pcp.pct_profitable_users, cp.channel_rank, cp.recommendation
FROM kept k
LEFT JOIN c ON c.week = k.week AND c.country = k.country AND c.channel = k.channel
LEFT JOIN s ON s.week = k.week AND s.country = k.country AND s.channel = k.channel
LEFT JOIN t ON t.week = k.week AND t.country = k.country AND t.channel = k.channel
LEFT JOIN pcp ON pcp.week = k.week AND pcp.country = k.country AND pcp.channel = k.channel
LEFT JOIN cp ON cp.week = k.week AND cp.country = k.country AND cp.channel = k.channel
