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
first AS (SELECT item_id, min(date_block_num) AS date_block_num FROM monthly GROUP BY 1),
active AS (SELECT DISTINCT date_block_num, shop_id FROM monthly),
launch AS (
  SELECT c.item_category_id, a.shop_id, f.item_id, least(coalesce(m.units, 0), 20) AS value
  FROM first f JOIN active a USING (date_block_num) LEFT JOIN monthly m USING (date_block_num, shop_id, item_id)
  LEFT JOIN item_catalog c ON c.item_id = f.item_id
  WHERE f.date_block_num >= 3
)
SELECT p.shop_id, p.item_id, c.item_category_id,
       (SELECT count(DISTINCT l.item_id) FROM launch l WHERE l.item_category_id = c.item_category_id) AS launches,
       (SELECT avg(l.value) FROM launch l WHERE l.item_category_id = c.item_category_id) AS category_mean,
       (SELECT avg(l.value) FROM launch l WHERE l.item_category_id = c.item_category_id AND l.shop_id = p.shop_id) AS shop_mean
FROM pairs p LEFT JOIN item_catalog c USING (item_id)
WHERE p.item_id NOT IN (SELECT item_id FROM first)
