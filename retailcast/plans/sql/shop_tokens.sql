-- City and format words of each shop name, with the fixed city correction.
SELECT shop_id, CASE WHEN regexp_extract_all(shop_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[1] = '!Ольмарск' THEN 'Ольмарск' ELSE regexp_extract_all(shop_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[1] END AS city, regexp_extract_all(shop_name, '[^\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')[2] AS shop_category FROM shops
