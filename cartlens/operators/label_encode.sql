-- Codes of brand, category and sub-category per training row.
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
SELECT f.user_session, f.product_id, b.code AS brand, k.code AS category, s.code AS sub_category
FROM f
JOIN c b ON b.column_name = 'brand' AND b.value = f.brand
JOIN c k ON k.column_name = 'category' AND k.value = f.category
JOIN c s ON s.column_name = 'sub_category' AND s.value = f.sub_category
