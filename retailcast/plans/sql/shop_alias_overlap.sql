-- Months in which a duplicate shop id and the shop it maps to both have sales lines.
WITH aliases AS (
  SELECT * FROM (VALUES (0, 57), (1, 58), (10, 11), (39, 40)) AS t(alias_shop_id, shop_id)
),
counts AS (
  SELECT date_block_num, shop_id, count(*) AS lines FROM daily_sales GROUP BY 1, 2
)
SELECT a.alias_shop_id, a.shop_id, o.date_block_num, o.lines AS alias_lines, n.lines AS shop_lines
FROM aliases a
JOIN counts o ON o.shop_id = a.alias_shop_id
JOIN counts n ON n.shop_id = a.shop_id AND n.date_block_num = o.date_block_num
