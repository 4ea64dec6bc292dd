-- Unrounded peer scores of every converted cohort.
SELECT week, country, channel, roas_score, frequency_score AS order_frequency_score, cpa_score, share_score AS spend_share_score
FROM ({{parts/ranked_channels}}) ranked
WHERE setting = 'equal' AND window_days = 35
