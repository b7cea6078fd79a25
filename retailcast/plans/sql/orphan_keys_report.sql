-- References to shops, items and categories missing from their dimension tables.
SELECT 'sales_item' AS "check", count(*) AS rows, count(DISTINCT item_id) AS distinct_keys
FROM daily_sales WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item_catalog)
UNION ALL
SELECT 'pair_item', count(*), count(DISTINCT item_id)
FROM forecast_pairs WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item_catalog)
UNION ALL
SELECT 'item_category', count(*), count(DISTINCT item_category_id)
FROM item_catalog WHERE item_category_id IS NOT NULL
  AND item_category_id NOT IN (SELECT item_category_id FROM item_categories)
UNION ALL
SELECT 'sales_shop', count(*), count(DISTINCT shop_id)
FROM daily_sales WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shops)
UNION ALL
SELECT 'pair_shop', count(*), count(DISTINCT shop_id)
FROM forecast_pairs WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shops)
