-- Training rows with filled, code-encoded brand, category and sub-category (no split).
WITH t AS {{purchase_dataset}},
f AS (SELECT * REPLACE (coalesce(brand, 'unknown') AS brand, coalesce(category, 'unknown') AS category,
                        coalesce(sub_category, 'unknown') AS sub_category) FROM t),
v AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'brand' AS column_name, brand AS value FROM f UNION
        SELECT DISTINCT 'category', category FROM f UNION
        SELECT DISTINCT 'sub_category', sub_category FROM f) u)
SELECT f.* REPLACE (b.code AS brand, k.code AS category, s.code AS sub_category)
FROM f
JOIN v b ON b.column_name = 'brand' AND b.value = f.brand
JOIN v k ON k.column_name = 'category' AND k.value = f.category
JOIN v s ON s.column_name = 'sub_category' AND s.value = f.sub_category
