-- Per mapped shop: first and last active month and idle months.
WITH valid AS (
  SELECT CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id, date_block_num, item_cnt_day FROM daily_sales
  WHERE item_id IS NOT NULL AND item_cnt_day > 0 AND item_cnt_day < 1000
    AND item_price > 0 AND item_price <= 50000 AND date_block_num >= 0
)
SELECT shop_id, min(date_block_num) AS first_month, max(date_block_num) AS last_month,
       count(DISTINCT date_block_num) AS active_months,
       max(date_block_num) - min(date_block_num) + 1 - count(DISTINCT date_block_num) AS idle_months,
       sum(item_cnt_day) AS units
FROM valid GROUP BY shop_id
