-- Attainment per target row with a 4-calendar-week rolling mean and a strict 7-days-earlier comparison.
WITH conv AS (SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table),
ca AS (SELECT week, country, channel, COUNT(DISTINCT user_id) AS n FROM conv GROUP BY week, country, channel),
repeated AS (
  SELECT DISTINCT country, channel FROM targets_table GROUP BY week, country, channel HAVING COUNT(*) > 1
), base AS (
  SELECT t.week, t.country, t.channel,
         CAST(COALESCE(ca.n, 0) AS DOUBLE) / NULLIF(CAST(t.target_conversions AS DOUBLE), 0) AS a
  FROM targets_table t
  LEFT JOIN ca ON t.week = ca.week AND t.country = ca.country AND t.channel = ca.channel
  WHERE NOT EXISTS (SELECT 1 FROM repeated r WHERE r.country IS NOT DISTINCT FROM t.country
                      AND r.channel IS NOT DISTINCT FROM t.channel)
), w AS (
  SELECT b.*,
         (SELECT AVG(x.a) FROM base x WHERE x.country IS NOT DISTINCT FROM b.country AND x.channel IS NOT DISTINCT FROM b.channel
            AND x.week BETWEEN b.week - 21 AND b.week) AS ra,
         (SELECT MAX(x.a) FROM base x WHERE x.country IS NOT DISTINCT FROM b.country AND x.channel IS NOT DISTINCT FROM b.channel
            AND x.week = b.week - 7) AS prev
  FROM base b
)
SELECT week, country, channel,
       round(a * 100 * 100) / 100 + 0.0 AS conversion_attainment_pct,
       round(ra * 100 * 100) / 100 + 0.0 AS rolling_4w_attainment_pct,
       prev AS prev_week_attainment,
       round(a / NULLIF(prev, 0) * 10000) / 10000 + 0.0 AS wow_ratio,
       CASE WHEN prev IS NULL THEN 'No Prior Week'
            WHEN a / NULLIF(prev, 0) > 1 THEN 'Improving'
            WHEN a / NULLIF(prev, 0) < 1 THEN 'Declining'
            ELSE 'No Change' END AS wow_direction
FROM w
