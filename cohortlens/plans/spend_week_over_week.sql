-- Cohort spend against the same series' spend seven days earlier.
WITH c AS (SELECT week, country, channel, SUM(spend) AS s FROM spend_table GROUP BY week, country, channel)
SELECT a.week, a.country, a.channel, CAST(a.s AS DOUBLE) AS spend, CAST(b.s AS DOUBLE) AS prior_spend,
       CAST(a.s AS DOUBLE) - CAST(b.s AS DOUBLE) AS change,
       CAST(a.s AS DOUBLE) / NULLIF(CAST(b.s AS DOUBLE), 0) AS change_ratio
FROM c a LEFT JOIN c b ON b.week = a.week - 7 AND a.country IS NOT DISTINCT FROM b.country
  AND a.channel IS NOT DISTINCT FROM b.channel
