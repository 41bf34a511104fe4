WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
-- Earliest cart or purchase time per (user, session, product).
SELECT user_id, user_session, product_id, min(ts) AS first_time FROM e
WHERE event_type IN ('cart', 'purchase') AND product_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id, user_session, product_id
