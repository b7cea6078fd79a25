-- Shops with pairs to forecast, after mapping duplicate shop ids.
WITH pairs_m AS (
  SELECT ID, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id, item_id FROM forecast_pairs
)
SELECT shop_id, count(*) AS pairs, count(DISTINCT item_id) AS distinct_items
FROM pairs_m GROUP BY shop_id
