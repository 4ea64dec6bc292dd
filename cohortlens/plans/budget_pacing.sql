-- Year-to-date actual against target spend per target row, for series without a repeated week.
WITH sa AS (SELECT week, country, channel, SUM(spend) AS s FROM spend_table GROUP BY week, country, channel),
base AS (
  SELECT t.week, t.country, t.channel, COALESCE(sa.s, 0) AS actual, t.target_spend
  FROM targets_table t
  LEFT JOIN sa ON t.week = sa.week AND t.country = sa.country AND t.channel = sa.channel
), repeated AS (
  SELECT DISTINCT country, channel FROM targets_table GROUP BY week, country, channel HAVING COUNT(*) > 1
), kept AS (
  SELECT b.* FROM base b
  WHERE NOT EXISTS (SELECT 1 FROM repeated r WHERE r.country IS NOT DISTINCT FROM b.country
                      AND r.channel IS NOT DISTINCT FROM b.channel)
)
SELECT k.week, k.country, k.channel,
       CAST((SELECT SUM(x.actual) FROM kept x WHERE x.country IS NOT DISTINCT FROM k.country
               AND x.channel IS NOT DISTINCT FROM k.channel AND year(x.week) = year(k.week) AND x.week <= k.week) AS DOUBLE)
         AS ytd_actual,
       CAST(COALESCE((SELECT SUM(x.target_spend) FROM kept x WHERE x.country IS NOT DISTINCT FROM k.country
               AND x.channel IS NOT DISTINCT FROM k.channel AND year(x.week) = year(k.week) AND x.week <= k.week), 0) AS DOUBLE)
         AS ytd_target,
       CAST((SELECT SUM(x.actual) FROM kept x WHERE x.country IS NOT DISTINCT FROM k.country
               AND x.channel IS NOT DISTINCT FROM k.channel AND year(x.week) = year(k.week) AND x.week <= k.week) AS DOUBLE)
         / NULLIF(CAST((SELECT SUM(x.target_spend) FROM kept x WHERE x.country IS NOT DISTINCT FROM k.country
               AND x.channel IS NOT DISTINCT FROM k.channel AND year(x.week) = year(k.week) AND x.week <= k.week) AS DOUBLE), 0)
         AS pacing
FROM kept k
