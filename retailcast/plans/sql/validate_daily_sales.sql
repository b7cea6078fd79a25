-- Daily sales rows the feature job drops, with the first failing rule.
WITH pairs_m AS (
  SELECT ID, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id, item_id FROM forecast_pairs
)
SELECT * FROM (
  SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, loaded_at,
         CASE WHEN item_id IS NULL THEN 'null_item'
              WHEN NOT coalesce(item_cnt_day > 0 AND item_cnt_day < 1000, false) THEN 'bad_quantity'
              WHEN NOT coalesce(item_price > 0 AND item_price <= 50000, false) THEN 'bad_price'
              WHEN CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END NOT IN (SELECT shop_id FROM pairs_m) THEN 'unscored_shop'
         END AS reason
  FROM daily_sales
) WHERE reason IS NOT NULL
