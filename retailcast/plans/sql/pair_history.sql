-- Sales history of every distinct mapped pair to forecast.
WITH pairs_m AS (
  SELECT DISTINCT CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id,
         item_id
  FROM forecast_pairs
),
clean AS (
  SELECT date_block_num, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id,
         item_id, item_cnt_day
  FROM daily_sales
  WHERE item_id IS NOT NULL AND item_cnt_day > 0 AND item_cnt_day < 1000 AND item_price > 0 AND item_price <= 50000
    AND (CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END)
        IN (SELECT shop_id FROM pairs_m)
),
monthly AS (
  SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS item_cnt
  FROM clean WHERE date_block_num >= 0 GROUP BY ALL
),
per_pair AS (
  SELECT shop_id, item_id, count(*) AS months_sold, sum(item_cnt) AS units,
         min(date_block_num) AS first_month, max(date_block_num) AS last_month,
         sum(CASE WHEN date_block_num > 30 THEN item_cnt ELSE 0 END) AS recent
  FROM monthly GROUP BY ALL
)
SELECT p.shop_id, p.item_id, coalesce(h.months_sold, 0) AS months_sold, coalesce(h.units, 0.0) AS units,
       h.first_month, h.last_month, coalesce(h.recent, 0.0) / 3.0 AS recent_mean_units
FROM pairs_m p LEFT JOIN per_pair h ON p.shop_id = h.shop_id AND p.item_id = h.item_id
