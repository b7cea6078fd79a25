-- Seasonal profile of clean units per item category and calendar month.
WITH pairs_m AS (
  SELECT DISTINCT CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id
  FROM forecast_pairs
),
clean AS (
  SELECT date_block_num, item_id, item_cnt_day
  FROM daily_sales
  WHERE item_id IS NOT NULL AND item_cnt_day > 0 AND item_cnt_day < 1000 AND item_price > 0 AND item_price <= 50000
    AND date_block_num >= 0
    AND (CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END)
        IN (SELECT shop_id FROM pairs_m)
),
per_cat AS (
  SELECT c.item_category_id, CAST(s.date_block_num % 12 AS BIGINT) AS month, sum(s.item_cnt_day) AS units
  FROM clean s LEFT JOIN item_catalog c ON s.item_id = c.item_id
  GROUP BY 1, 2
),
periods AS (
  SELECT CAST(date_block_num % 12 AS BIGINT) AS month, count(*) AS periods
  FROM (SELECT DISTINCT date_block_num FROM clean) GROUP BY 1
),
means AS (
  SELECT p.item_category_id, p.month, p.units, q.periods, p.units / q.periods AS mean_units
  FROM per_cat p JOIN periods q ON p.month = q.month
)
SELECT item_category_id, month, units, periods, mean_units,
       coalesce(mean_units / nullif(avg(mean_units) OVER (PARTITION BY item_category_id), 0), 0.0)
         AS seasonal_index
FROM means
