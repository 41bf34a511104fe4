WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
-- Earliest cart or purchase row per (session, product), after the first-event dedup.
, d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_type, product_id, user_id, user_session
      ORDER BY ts, price, brand NULLS LAST, category_code NULLS LAST, category_id NULLS LAST) AS rn
    FROM e) t
  WHERE rn = 1 AND event_type IN ('cart', 'purchase') AND product_id IS NOT NULL)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM (
  SELECT *, row_number() OVER (PARTITION BY user_session, product_id
    ORDER BY ts, CASE WHEN event_type = 'cart' THEN 0 ELSE 1 END, user_id NULLS LAST, price) AS rn2
  FROM d) t
WHERE rn2 = 1
