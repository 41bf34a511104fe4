-- Missing brand, category and sub-category of training rows become 'unknown'.
WITH t AS {{purchase_dataset}},
f AS (SELECT user_session, product_id, coalesce(brand, 'unknown') AS brand, coalesce(category, 'unknown') AS category,
             coalesce(sub_category, 'unknown') AS sub_category FROM t)
SELECT * FROM f
