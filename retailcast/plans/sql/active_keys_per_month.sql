-- Per month: active shops and items, grid size, sold pairs and units.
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
SELECT date_block_num, count(DISTINCT shop_id) AS shops, count(DISTINCT item_id) AS items,
       count(DISTINCT shop_id) * count(DISTINCT item_id) AS grid_rows,
       count(DISTINCT (shop_id, item_id)) AS sold_pairs, sum(item_cnt_day) AS units,
       (SELECT max(date_block_num) FROM clean) AS last_period
FROM clean GROUP BY date_block_num
