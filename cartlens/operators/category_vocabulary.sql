-- Value-to-code tables: 0-based rank of each distinct filled value per column.
WITH t AS {{purchase_dataset}},
f AS (SELECT user_session, product_id, coalesce(brand, 'unknown') AS brand, coalesce(category, 'unknown') AS category,
             coalesce(sub_category, 'unknown') AS sub_category FROM t)
, v AS (
  SELECT column_name, value, count(*) AS n_rows FROM (
    SELECT 'brand' AS column_name, brand AS value FROM f UNION ALL
    SELECT 'category', category FROM f UNION ALL
    SELECT 'sub_category', sub_category FROM f) u
  GROUP BY column_name, value),
c AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code, n_rows FROM v)
SELECT column_name, value, code, n_rows FROM c
