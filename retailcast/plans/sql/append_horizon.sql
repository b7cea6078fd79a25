-- The zero-filled panel plus one zero row per distinct pair to forecast in month 34.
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
monthly AS (
  SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS item_cnt,
         count(*) AS transaction_nb, sum(item_cnt_day * item_price) AS "transaction",
         avg(item_price) AS mean_price
  FROM clean GROUP BY date_block_num, shop_id, item_id
),
month_shops AS (SELECT DISTINCT date_block_num, shop_id FROM clean WHERE date_block_num >= 0),
month_items AS (SELECT DISTINCT date_block_num, item_id FROM clean WHERE date_block_num >= 0),
grid AS (
  SELECT s.date_block_num, s.shop_id, i.item_id
  FROM month_shops s JOIN month_items i ON s.date_block_num = i.date_block_num
),
panel AS (
  SELECT g.date_block_num, g.shop_id, g.item_id,
         coalesce(m.item_cnt, 0.0) AS item_cnt,
         coalesce(m.transaction_nb, 0) AS transaction_nb,
         coalesce(m."transaction", 0.0) AS "transaction",
         coalesce(m.mean_price, 0.0) AS mean_price
  FROM grid g LEFT JOIN monthly m
    ON g.date_block_num = m.date_block_num AND g.shop_id = m.shop_id AND g.item_id = m.item_id
),
panel_h AS (
  SELECT * FROM panel
  UNION ALL
  SELECT DISTINCT 34 AS date_block_num, shop_id, item_id, 0.0 AS item_cnt,
         0 AS transaction_nb, 0.0 AS "transaction", 0.0 AS mean_price
  FROM pairs_m
)
SELECT * FROM panel_h
