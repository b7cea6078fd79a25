-- Distinct sale date texts, parsed as dd.mm.yyyy and checked against the month index.
WITH per_text AS (
  SELECT date, date_block_num, count(*) AS n FROM daily_sales GROUP BY date, date_block_num
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                 THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE) END AS sale_date
  FROM per_text
),
indexed AS (
  SELECT *, CAST((year(sale_date) - 2013) * 12 + month(sale_date) - 1 AS BIGINT) AS month_index
  FROM parsed
)
SELECT date, any_value(sale_date) AS sale_date, any_value(month_index) AS month_index,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN sale_date IS NULL OR date_block_num <> month_index THEN n ELSE 0 END) AS BIGINT)
         AS mismatched_rows
FROM indexed GROUP BY date
