WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
-- First cart and purchase rows with their session's within-day duration.
, d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_type, product_id, user_id, user_session
      ORDER BY ts, price, brand NULLS LAST, category_code NULLS LAST, category_id NULLS LAST) AS rn
    FROM e) t
  WHERE rn = 1 AND event_type IN ('cart', 'purchase')),
s AS (SELECT user_session, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) % 86400 AS duration FROM e GROUP BY user_session)
SELECT d.event_time, d.event_type, d.product_id, d.category_id, d.category_code, d.brand, d.price, d.user_id,
       d.user_session, s.duration
FROM d LEFT JOIN s USING (user_session)
