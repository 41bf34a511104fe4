WITH e AS (
  SELECT user_session, product_id, event_type, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts
  FROM shop_events WHERE user_session IS NOT NULL
), c AS (
  SELECT d.user_session, d.product_id, d.cart_time, d.brand, d.category, d.sub_category,
    (SELECT min(e.ts) FROM e WHERE e.user_session = d.user_session AND e.product_id = d.product_id
     AND e.event_type = 'purchase' AND e.ts >= d.cart_time) AS buy_time
  FROM {{cart_time_dataset}} d
)
SELECT user_session, product_id, cart_time,
  (SELECT count(*) FROM c o WHERE o.product_id = c.product_id AND o.cart_time < c.cart_time) AS product_carts,
  (SELECT count(*) FROM c o WHERE o.product_id = c.product_id AND o.buy_time < c.cart_time) AS product_bought,
  CASE WHEN brand IS NOT NULL THEN (SELECT count(*) FROM c o WHERE o.brand = c.brand AND o.cart_time < c.cart_time) END AS brand_carts,
  CASE WHEN brand IS NOT NULL THEN (SELECT count(*) FROM c o WHERE o.brand = c.brand AND o.buy_time < c.cart_time) END AS brand_bought,
  CASE WHEN category IS NOT NULL THEN (SELECT count(*) FROM c o WHERE o.category = c.category AND o.cart_time < c.cart_time) END AS category_carts,
  CASE WHEN category IS NOT NULL THEN (SELECT count(*) FROM c o WHERE o.category = c.category AND o.buy_time < c.cart_time) END AS category_bought,
  CASE WHEN sub_category IS NOT NULL THEN (SELECT count(*) FROM c o WHERE o.sub_category = c.sub_category AND o.cart_time < c.cart_time) END AS sub_category_carts,
  CASE WHEN sub_category IS NOT NULL THEN (SELECT count(*) FROM c o WHERE o.sub_category = c.sub_category AND o.buy_time < c.cart_time) END AS sub_category_bought
FROM c
