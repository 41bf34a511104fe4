-- Brand spellings sharing a lower-cased, trimmed key with another spelling.
WITH s AS (
  SELECT brand, lower(trim(brand)) AS brand_key, count(*) AS n_rows, count(DISTINCT product_id) AS n_products
  FROM shop_events WHERE brand IS NOT NULL GROUP BY brand)
SELECT brand_key, brand, n_rows, n_products FROM s
WHERE brand_key IN (SELECT brand_key FROM s GROUP BY brand_key HAVING count(*) > 1)
