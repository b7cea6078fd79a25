-- Monthly keys changed by rows loaded on or after 2015-11-01.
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
before AS (
  SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS units, count(*) AS lines
  FROM clean WHERE loaded_at < TIMESTAMP '2015-11-01 00:00:00' GROUP BY ALL
),
after AS (
  SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS units, count(*) AS lines
  FROM clean GROUP BY ALL
)
SELECT a.date_block_num, a.shop_id, a.item_id, b.units AS units_before, a.units AS units_after,
       b.lines AS lines_before, a.lines AS lines_after
FROM after a LEFT JOIN before b
  ON a.date_block_num = b.date_block_num AND a.shop_id = b.shop_id AND a.item_id = b.item_id
WHERE b.units IS NULL OR b.units <> a.units OR b.lines <> a.lines
