-- The training table written with plain joins and windows, one row per
-- (session, product) with a cart or purchase.
WITH e AS (
  SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts
  FROM shop_events WHERE user_session IS NOT NULL
),
carts AS (
  SELECT * FROM e WHERE event_type IN ('cart', 'purchase') AND product_id IS NOT NULL
),
src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_session, product_id
      ORDER BY ts, CASE WHEN event_type = 'cart' THEN 0 ELSE 1 END, user_id NULLS LAST, price,
               brand NULLS LAST, category_code NULLS LAST) AS rn
    FROM carts) t
  WHERE rn = 1
),
lab AS (
  SELECT user_session, product_id, max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased
  FROM carts GROUP BY user_session, product_id
),
sv AS (
  SELECT user_session,
         sum(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS num_views_session,
         CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) % 86400 AS duration
  FROM e GROUP BY user_session
),
pv AS (
  SELECT user_session, product_id, sum(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS num_views_product
  FROM e WHERE product_id IS NOT NULL GROUP BY user_session, product_id
),
us AS (
  SELECT user_id, user_session,
         row_number() OVER (PARTITION BY user_id ORDER BY min(ts), user_session) - 1 AS num_prev_sessions
  FROM carts WHERE user_id IS NOT NULL GROUP BY user_id, user_session
),
up AS (
  SELECT user_id, user_session, product_id,
         row_number() OVER (PARTITION BY user_id, product_id ORDER BY min(ts), user_session) - 1 AS num_prev_product_views
  FROM carts WHERE user_id IS NOT NULL GROUP BY user_id, user_session, product_id
)
SELECT src.user_session, src.product_id, src.user_id, src.price, src.brand,
       string_split(src.category_code, '.')[1] AS category,
       string_split(src.category_code, '.')[2] AS sub_category,
       CAST(lab.purchased AS INTEGER) AS purchased,
       CAST(sv.num_views_session AS BIGINT) AS num_views_session,
       CAST(pv.num_views_product AS BIGINT) AS num_views_product,
       CAST(hour(src.ts) AS INTEGER) AS hour, CAST(minute(src.ts) AS INTEGER) AS minute,
       CAST(isodow(src.ts) - 1 AS INTEGER) AS weekday,
       CAST(sv.duration AS BIGINT) AS duration,
       CAST(us.num_prev_sessions AS BIGINT) AS num_prev_sessions,
       CAST(up.num_prev_product_views AS BIGINT) AS num_prev_product_views
FROM src
JOIN lab USING (user_session, product_id)
JOIN sv USING (user_session)
JOIN pv USING (user_session, product_id)
LEFT JOIN us ON us.user_id = src.user_id AND us.user_session = src.user_session
LEFT JOIN up ON up.user_id = src.user_id AND up.user_session = src.user_session AND up.product_id = src.product_id
