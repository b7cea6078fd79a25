-- Daily sales with a price above 0 and at most 50000.
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, loaded_at FROM daily_sales WHERE item_price > 0 AND item_price <= 50000
