-- Daily sales with units strictly between 0 and 1000.
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, loaded_at FROM daily_sales WHERE item_cnt_day > 0 AND item_cnt_day < 1000
