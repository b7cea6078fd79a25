-- Type and subtype words of each category name.
SELECT item_category_id, regexp_extract_all(item_category_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[1] AS type,
       coalesce(regexp_extract_all(item_category_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[2], regexp_extract_all(item_category_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[1]) AS subtype
FROM item_categories
