WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
-- Earliest row per (event_type, product_id, user_id, user_session).
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM (
  SELECT *, row_number() OVER (PARTITION BY event_type, product_id, user_id, user_session
    ORDER BY ts, price, brand NULLS LAST, category_code NULLS LAST, category_id NULLS LAST) AS rn
  FROM e) t
WHERE rn = 1
