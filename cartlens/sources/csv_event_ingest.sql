-- Typed rows of valid delivered CSV lines.
WITH c AS (
  SELECT file_name, line_no,
         regexp_replace(CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                        '\r$', '') AS text
  FROM event_csv_lines),
f AS (
  SELECT *, regexp_extract(text,
    '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$',
    ['f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8', 'f9']) AS g,
    regexp_full_match(text,
    '("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)') AS shaped
  FROM c),
u AS (
  SELECT file_name, line_no, text, shaped,
    nullif(CASE WHEN starts_with(g.f1, '"') THEN replace(g.f1[2:-2], '""', '"') ELSE g.f1 END, '') AS event_time,
    nullif(CASE WHEN starts_with(g.f2, '"') THEN replace(g.f2[2:-2], '""', '"') ELSE g.f2 END, '') AS event_type,
    nullif(CASE WHEN starts_with(g.f3, '"') THEN replace(g.f3[2:-2], '""', '"') ELSE g.f3 END, '') AS product_id,
    nullif(CASE WHEN starts_with(g.f4, '"') THEN replace(g.f4[2:-2], '""', '"') ELSE g.f4 END, '') AS category_id,
    nullif(CASE WHEN starts_with(g.f5, '"') THEN replace(g.f5[2:-2], '""', '"') ELSE g.f5 END, '') AS category_code,
    nullif(CASE WHEN starts_with(g.f6, '"') THEN replace(g.f6[2:-2], '""', '"') ELSE g.f6 END, '') AS brand,
    nullif(CASE WHEN starts_with(g.f7, '"') THEN replace(g.f7[2:-2], '""', '"') ELSE g.f7 END, '') AS price,
    nullif(CASE WHEN starts_with(g.f8, '"') THEN replace(g.f8[2:-2], '""', '"') ELSE g.f8 END, '') AS user_id,
    nullif(CASE WHEN starts_with(g.f9, '"') THEN replace(g.f9[2:-2], '""', '"') ELSE g.f9 END, '') AS user_session
  FROM f),
k AS (
  SELECT *,
    CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'empty'
         WHEN shaped
          AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
          AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL
          AND regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(price AS DOUBLE) IS NOT NULL
          AND (product_id IS NULL OR (regexp_full_match(product_id, '-?[0-9]+') AND try_cast(product_id AS BIGINT) IS NOT NULL))
          AND (category_id IS NULL OR (regexp_full_match(category_id, '-?[0-9]+') AND try_cast(category_id AS BIGINT) IS NOT NULL))
          AND (user_id IS NULL OR (regexp_full_match(user_id, '-?[0-9]+') AND try_cast(user_id AS BIGINT) IS NOT NULL))
         THEN 'valid' ELSE 'invalid' END AS kind
  FROM u)
SELECT file_name, line_no, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS event_time, event_type,
       CAST(product_id AS BIGINT) AS product_id, CAST(category_id AS BIGINT) AS category_id, category_code, brand,
       CAST(price AS DOUBLE) AS price, CAST(user_id AS BIGINT) AS user_id, user_session
FROM k WHERE kind = 'valid'
