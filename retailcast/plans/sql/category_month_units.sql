-- Clean units, revenue and items per month and item category.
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
SELECT s.date_block_num, c.item_category_id, sum(s.item_cnt_day) AS units,
       sum(s.item_cnt_day * s.item_price) AS revenue, count(DISTINCT s.item_id) AS items
FROM clean s LEFT JOIN item_catalog c ON s.item_id = c.item_id
GROUP BY s.date_block_num, c.item_category_id
