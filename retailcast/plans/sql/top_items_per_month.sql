-- The ten items with most clean units per month.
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
per_item AS (SELECT date_block_num, item_id, sum(item_cnt_day) AS units FROM clean GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date_block_num ORDER BY units DESC, item_id) AS rank,
         units / sum(units) OVER (PARTITION BY date_block_num) AS share
  FROM per_item
)
SELECT date_block_num, CAST(rank AS BIGINT) AS rank, item_id, units, share FROM ranked WHERE rank <= 10
