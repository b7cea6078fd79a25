-- Calendar year and 0-based month of each month index, plus the horizon.
SELECT date_block_num, CAST(floor(date_block_num / 12) + 2013 AS BIGINT) AS year,
       CAST(((date_block_num % 12) + 12) % 12 AS BIGINT) AS month
FROM (SELECT DISTINCT date_block_num FROM daily_sales UNION SELECT 34)
