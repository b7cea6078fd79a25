-- Sale lines occurring more than once (null equals null), with load statistics.
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day,
       count(*) AS copies, count(DISTINCT loaded_at) AS loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM daily_sales
GROUP BY date, date_block_num, shop_id, item_id, item_price, item_cnt_day
HAVING count(*) > 1
