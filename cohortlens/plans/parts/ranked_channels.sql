-- Every converted cohort with its ratios, peer scores and ranking, once per revenue window and
-- per setting of weights and thresholds.  Orders meet conversions once, and each cohort is
-- summed up once; the four ratios are scored as rows of one long table.
WITH matched AS (
  SELECT w.window_days, date_trunc('week', c.day)::DATE AS week, c.country, c.channel, c.user_id, o.order_id, o.revenue,
         c.day IS NOT NULL AND c.country IS NOT NULL AND c.channel IS NOT NULL AS keyed
  FROM (SELECT *, timezone('UTC', conversion_date)::DATE AS day FROM conversion_table) c
  CROSS JOIN (SELECT unnest([7, 14, 28, 35]) AS window_days) w
  LEFT JOIN (SELECT *, timezone('UTC', order_date)::DATE AS day FROM orders_table) o
    ON o.user_id = c.user_id AND o.day - c.day BETWEEN 0 AND w.window_days - 1
), cohorts AS (
  SELECT window_days, week, country, channel,
         coalesce(sum(revenue), 0)::DOUBLE AS revenue,
         CASE WHEN bool_and(keyed) THEN count(DISTINCT user_id) END AS users,
         CASE WHEN bool_and(keyed) THEN count(DISTINCT (user_id, order_id)) FILTER (order_id IS NOT NULL) END AS orders
  FROM matched GROUP BY window_days, week, country, channel
), budgets AS (
  SELECT week, country, channel, sum(spend) AS spend, sum(sum(spend)) OVER (PARTITION BY week, country) AS of_country
  FROM spend_table GROUP BY week, country, channel
), ratios AS (
  SELECT c.*, b.spend::DOUBLE AS spend,
         c.revenue / nullif(b.spend::DOUBLE, 0) AS roas,
         b.spend::DOUBLE / nullif(c.users, 0) AS cpa,
         c.orders::DOUBLE / nullif(c.users, 0) AS frequency,
         b.spend::DOUBLE / nullif(b.of_country::DOUBLE, 0) AS share
  FROM cohorts c LEFT JOIN budgets b USING (week, country, channel)
), long AS (
  SELECT window_days, week, country, channel, unnest(['roas', 'cpa', 'frequency', 'share']) AS ratio,
         unnest([roas, cpa, frequency, share]) AS value
  FROM ratios
), placed AS (
  SELECT *, min(value) OVER peers AS low, max(value) OVER peers AS high
  FROM long WINDOW peers AS (PARTITION BY window_days, ratio, week, country)
), wide AS (
  SELECT window_days, week, country, channel,
         max(score) FILTER (ratio = 'roas') AS roas_score, max(score) FILTER (ratio = 'cpa') AS cpa_score,
         max(score) FILTER (ratio = 'frequency') AS frequency_score, max(score) FILTER (ratio = 'share') AS share_score
  FROM (SELECT *, CASE WHEN low = high THEN 1.0::DOUBLE WHEN ratio = 'cpa' THEN (high - value) / (high - low)
                       ELSE (value - low) / (high - low) END AS score FROM placed)
  GROUP BY window_days, week, country, channel
), settings AS (
  SELECT * FROM (VALUES ('equal', 1 / 3::DOUBLE, 1 / 3::DOUBLE, 1 / 3::DOUBLE, 0.75, 0.40),
                        ('weighted', 0.5::DOUBLE, 0.3::DOUBLE, 0.2::DOUBLE, 0.70, 0.35))
    s(setting, roas_weight, frequency_weight, cpa_weight, scale_up, maintain)
), weighed AS (
  SELECT s.*, r.*, w.roas_score, w.cpa_score, w.frequency_score, w.share_score,
         s.roas_weight * w.roas_score + s.frequency_weight * w.frequency_score + s.cpa_weight * w.cpa_score AS base,
         round(base * (0.9 + 0.1 * w.share_score) * 10000) / 10000 AS adjusted
  FROM settings s CROSS JOIN ratios r
  JOIN wide w ON w.window_days = r.window_days AND w.week IS NOT DISTINCT FROM r.week
    AND w.country IS NOT DISTINCT FROM r.country AND w.channel IS NOT DISTINCT FROM r.channel
)
SELECT *, dense_rank() OVER (PARTITION BY setting, window_days, week, country ORDER BY adjusted DESC NULLS LAST) AS place
FROM weighed
