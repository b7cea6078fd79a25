-- Per month: items making their first clean sale and their launch units.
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
),
first AS (SELECT item_id, min(date_block_num) AS m FROM clean GROUP BY item_id)
SELECT c.date_block_num, count(DISTINCT c.item_id) AS new_items, sum(c.item_cnt_day) AS launch_units,
       count(DISTINCT c.shop_id) AS shops_reached
FROM clean c JOIN first f ON c.item_id = f.item_id AND c.date_block_num = f.m
GROUP BY c.date_block_num
