-- Ranked weeks whose recommendation differs from the series' previous ranked week.
WITH cp AS (SELECT * FROM ({{channel_prioritization}}) x),
prev AS (
  SELECT c.*,
         (SELECT MAX(p.week) FROM cp p WHERE p.country IS NOT DISTINCT FROM c.country
            AND p.channel IS NOT DISTINCT FROM c.channel AND p.week < c.week) AS previous_week
  FROM cp c
)
SELECT c.week, c.country, c.channel, c.previous_week, p.recommendation AS previous_recommendation, c.recommendation,
       c.adjusted_composite_score - p.adjusted_composite_score AS score_change
FROM prev c JOIN cp p ON p.week = c.previous_week AND p.country IS NOT DISTINCT FROM c.country
  AND p.channel IS NOT DISTINCT FROM c.channel
WHERE p.recommendation <> c.recommendation
