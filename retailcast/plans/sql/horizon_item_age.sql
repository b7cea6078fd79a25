-- Per distinct pair to forecast: first sale month, age and new-item flag in month 34.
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
first AS (SELECT item_id, min(date_block_num) AS first_sale_date FROM clean GROUP BY item_id),
items AS (
  SELECT c.item_id, c.item_category_id, CAST(coalesce(f.first_sale_date, 34) AS BIGINT) AS first_sale_date
  FROM item_catalog c LEFT JOIN first f ON c.item_id = f.item_id
)
SELECT p.shop_id, p.item_id, i.first_sale_date,
       34 - i.first_sale_date AS since_first_sale,
       coalesce(i.first_sale_date = 34, false) AS new_item
FROM (SELECT DISTINCT shop_id, item_id FROM pairs_m) p LEFT JOIN items i ON p.item_id = i.item_id
