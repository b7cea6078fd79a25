-- Rejected data lines of the latest delivery of each uploaded file, with the first broken rule.
WITH latest AS (
  SELECT file_name, max(received_at) AS received_at FROM sales_feed GROUP BY file_name
),
lines AS (
  SELECT f.* FROM sales_feed f
  JOIN latest l ON f.file_name = l.file_name AND f.received_at = l.received_at
),
headers AS (
  SELECT file_name, received_at,
         list_transform(string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ','),
                        lambda x: lower(trim(x))) AS names
  FROM lines WHERE line_no = 1
),
hdr AS (
  SELECT file_name, received_at,
         len(names) = 6 AND list_sort(names) = ['date', 'date_block_num', 'item_cnt_day', 'item_id', 'item_price', 'shop_id'] AS header_ok,
         list_position(names, 'date') AS p_date,
         list_position(names, 'date_block_num') AS p_date_block_num,
         list_position(names, 'shop_id') AS p_shop_id,
         list_position(names, 'item_id') AS p_item_id,
         list_position(names, 'item_price') AS p_item_price,
         list_position(names, 'item_cnt_day') AS p_item_cnt_day
  FROM headers
),
data AS (
  SELECT l.file_name, l.received_at, l.line_no, l.line,
         regexp_replace(l.line, '\r$', '') AS text,
         list_transform(string_split(regexp_replace(l.line, '\r$', ''), ','),
                        lambda x: CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"')
                                  THEN substr(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END) AS fields,
         coalesce(h.header_ok, false) AS header_ok,
         h.p_date, h.p_date_block_num, h.p_shop_id, h.p_item_id, h.p_item_price, h.p_item_cnt_day
  FROM lines l LEFT JOIN hdr h ON l.file_name = h.file_name AND l.received_at = h.received_at
  WHERE l.line_no > 1
),
valued AS (
  SELECT *, fields[p_date] AS v_date, fields[p_date_block_num] AS v_date_block_num,
         fields[p_shop_id] AS v_shop_id, fields[p_item_id] AS v_item_id,
         fields[p_item_price] AS v_item_price, fields[p_item_cnt_day] AS v_item_cnt_day
  FROM data WHERE NOT header_ok OR text <> ''
),
classified AS (
  SELECT *,
         CASE WHEN NOT header_ok THEN 'bad_header'
              WHEN len(fields) <> 6 THEN 'field_count'
              WHEN list_contains(fields, '') THEN 'empty_value'
              WHEN NOT (regexp_full_match(v_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                        AND try_strptime(v_date, '%d.%m.%Y') IS NOT NULL) THEN 'bad_date'
              WHEN NOT (regexp_full_match(v_date_block_num, '[+-]?[0-9]+') AND TRY_CAST(v_date_block_num AS BIGINT) IS NOT NULL
                        AND regexp_full_match(v_shop_id, '[+-]?[0-9]+') AND TRY_CAST(v_shop_id AS BIGINT) IS NOT NULL
                        AND regexp_full_match(v_item_id, '[+-]?[0-9]+') AND TRY_CAST(v_item_id AS BIGINT) IS NOT NULL
                        AND regexp_full_match(v_item_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(v_item_price AS DOUBLE) IS NOT NULL
                        AND regexp_full_match(v_item_cnt_day, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(v_item_cnt_day AS DOUBLE) IS NOT NULL)
                   THEN 'bad_number'
         END AS reason
  FROM valued
)
SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL
