-- Decoded campaigns running at 2022-05-01 00:00 UTC (epoch 1651363200).
SELECT * FROM (
-- include: campaign_decode
)
WHERE adv_campaign_datetime_start <= 1651363200 AND 1651363200 < adv_campaign_datetime_end
