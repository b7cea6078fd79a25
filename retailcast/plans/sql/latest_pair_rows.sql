WITH pairs AS (
  SELECT DISTINCT CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id, item_id
  FROM forecast_pairs
),
clean AS (
  SELECT date_block_num, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id,
         item_id, item_cnt_day, item_price
  FROM daily_sales
  WHERE item_id IS NOT NULL AND item_cnt_day > 0 AND item_cnt_day < 1000 AND item_price > 0 AND item_price <= 50000
),
monthly AS (
  SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS units, count(*) AS lines, avg(item_price) AS price
  FROM clean WHERE shop_id IN (SELECT shop_id FROM pairs) GROUP BY ALL
),
grid AS (
  SELECT date_block_num, shop_id, item_id
  FROM (SELECT DISTINCT date_block_num, shop_id FROM monthly WHERE date_block_num >= 0)
  JOIN (SELECT DISTINCT date_block_num, item_id FROM monthly) USING (date_block_num)
),
cities AS (
  SELECT shop_id, CASE city WHEN '!Ольмарск' THEN 'Ольмарск' ELSE nullif(city, '') END AS city
  FROM (SELECT shop_id, regexp_extract(shop_name, '[^\s\x{85}\x{A0}\x{2000}-\x{200A}\x{202F}\x{3000}]+') AS city FROM shops)
),
panel AS (
  SELECT g.*, coalesce(units, 0) AS item_cnt, coalesce(lines, 0) AS transaction_nb, coalesce(price, 0) AS mean_price,
         c.item_category_id, s.city
  FROM grid g LEFT JOIN monthly USING (date_block_num, shop_id, item_id)
  LEFT JOIN item_catalog c ON c.item_id = g.item_id LEFT JOIN cities s ON s.shop_id = g.shop_id
),
means AS (
  SELECT *, avg(item_cnt) OVER (PARTITION BY date_block_num, item_id) AS item_cnt_mean_item,
         CASE WHEN item_category_id IS NOT NULL
              THEN avg(item_cnt) OVER (PARTITION BY date_block_num, shop_id, item_category_id) END AS item_cnt_mean_shop_cat,
         CASE WHEN city IS NOT NULL THEN avg(item_cnt) OVER (PARTITION BY date_block_num, item_id, city) END AS item_cnt_mean_city,
         row_number() OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num DESC) AS rows_back
  FROM panel
)
SELECT shop_id, item_id, rows_back, date_block_num, item_cnt, transaction_nb, mean_price,
       item_cnt_mean_item, item_cnt_mean_shop_cat, item_cnt_mean_city
FROM means WHERE rows_back <= 3
