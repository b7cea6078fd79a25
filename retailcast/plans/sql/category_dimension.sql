-- Category dimension with coded type and subtype.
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
),
all_labels AS (
  SELECT 'shop_city' AS attribute, shop_id AS id, CASE WHEN regexp_extract_all(shop_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[1] = '!Ольмарск' THEN 'Ольмарск' ELSE regexp_extract_all(shop_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[1] END AS label FROM shops
  UNION ALL SELECT attribute, id, bucketed FROM bucketed
  UNION ALL SELECT 'item_subtype', item_category_id,
         coalesce(regexp_extract_all(item_category_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[2], regexp_extract_all(item_category_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[1]) FROM item_categories
),
codes AS (
  SELECT attribute, label, CAST(dense_rank() OVER (PARTITION BY attribute ORDER BY label) - 1 AS BIGINT) AS code
  FROM (SELECT DISTINCT attribute, label FROM all_labels WHERE label IS NOT NULL)
)
SELECT k.item_category_id,
       max(CASE WHEN a.attribute = 'item_subtype' THEN c.code END) AS subtype_code,
       max(CASE WHEN a.attribute = 'item_type' THEN c.code END) AS type_code
FROM item_categories k
JOIN all_labels a ON a.id = k.item_category_id AND a.attribute IN ('item_type', 'item_subtype')
LEFT JOIN codes c ON c.attribute = a.attribute AND c.label = a.label
GROUP BY k.item_category_id
