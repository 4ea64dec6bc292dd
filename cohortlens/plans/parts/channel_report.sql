-- The ranking's columns as they are reported, for every window and setting.
SELECT setting, window_days::INTEGER AS window_days, week, country, channel,
  round(roas * 10000) / 10000 AS roas,
  round(cpa * 100) / 100 AS cost_per_conversion,
  round(frequency * 10000) / 10000 AS avg_orders_per_user_5w,
  round(share * 100 * 100) / 100 AS spend_share_pct,
  round(revenue * 100) / 100 AS total_5w_revenue,
  round(spend * 100) / 100 AS total_spend,
  users AS converted_users,
  orders::BIGINT AS total_orders_5w,
  round(roas_score * 10000) / 10000 AS roas_score,
  round(frequency_score * 10000) / 10000 AS order_frequency_score,
  round(cpa_score * 10000) / 10000 AS cpa_score,
  round(base * 10000) / 10000 AS base_composite_score,
  adjusted AS adjusted_composite_score,
  place AS channel_rank,
  CASE WHEN adjusted >= scale_up THEN 'Scale up' WHEN adjusted >= maintain THEN 'Maintain / optimize'
       ELSE 'Scale down / deprioritize' END AS recommendation
FROM ({{parts/ranked_channels}}) ranked
