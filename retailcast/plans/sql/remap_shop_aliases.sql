-- Daily sales with duplicate shop ids mapped to the shops they duplicate.
SELECT date, date_block_num, CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id, item_id, item_price, item_cnt_day, loaded_at FROM daily_sales
