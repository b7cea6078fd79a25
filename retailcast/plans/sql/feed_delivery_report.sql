-- Per delivery of the upload feed: line counts and whether a later delivery replaces it.
SELECT file_name, received_at, count(*) AS lines,
       CAST(sum(CASE WHEN line_no > 1 AND regexp_replace(line, '\r$', '') <> '' THEN 1 ELSE 0 END) AS BIGINT)
         AS data_lines,
       received_at < max(received_at) OVER (PARTITION BY file_name) AS superseded,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM sales_feed GROUP BY file_name, received_at
