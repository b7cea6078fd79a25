-- Items with pairs to forecast but no clean sale in a forecast shop.
WITH pairs_m AS (
  SELECT ID, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id, item_id FROM forecast_pairs
),
clean AS (
  SELECT date, date_block_num, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id, item_id, item_price,
         item_cnt_day, loaded_at
  FROM daily_sales
  WHERE item_id IS NOT NULL AND item_cnt_day > 0 AND item_cnt_day < 1000
    AND item_price > 0 AND item_price <= 50000
    AND CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END IN (SELECT shop_id FROM pairs_m)
)
SELECT p.item_id, p.pairs,
       (SELECT count(*) FROM daily_sales s WHERE s.item_id = p.item_id) AS raw_rows,
       p.item_id IN (SELECT item_id FROM item_catalog) AS in_catalog
FROM (SELECT item_id, count(*) AS pairs FROM forecast_pairs GROUP BY item_id) p
WHERE p.item_id NOT IN (SELECT item_id FROM clean)
