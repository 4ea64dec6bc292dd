-- Channels ranked 1 to 3 (dense rank) in their week and country.
SELECT week, country, channel, adjusted_composite_score, channel_rank, recommendation
FROM ({{channel_prioritization}}) cp
WHERE channel_rank <= 3
