-- Shop-format and category-type labels, rare ones replaced by 'other'.
WITH labelled AS (
  SELECT 'shop_category' AS attribute, shop_id AS id, regexp_extract_all(shop_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[2] AS label FROM shops
  UNION ALL
  SELECT 'item_type', item_category_id, regexp_extract_all(item_category_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[1] FROM item_categories
),
counts AS (
  SELECT attribute, label, count(*) AS n FROM labelled WHERE label IS NOT NULL GROUP BY attribute, label
),
bucketed AS (
  SELECT l.attribute, l.id, l.label,
         CASE WHEN c.n >= 5 THEN l.label ELSE 'other' END AS bucketed
  FROM labelled l LEFT JOIN counts c ON l.attribute = c.attribute AND l.label = c.label
)
SELECT attribute, id, label, bucketed FROM bucketed
