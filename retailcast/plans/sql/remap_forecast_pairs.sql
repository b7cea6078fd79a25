-- Pairs to forecast with mapped shops; shared_pair marks IDs sharing a mapped pair.
WITH pairs_m AS (
  SELECT ID, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id, item_id FROM forecast_pairs
)
SELECT ID, shop_id, item_id,
       count(*) OVER (PARTITION BY shop_id, item_id) > 1 AS shared_pair
FROM pairs_m
