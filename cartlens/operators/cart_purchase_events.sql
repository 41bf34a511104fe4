-- Cart and purchase rows of sessions.
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM shop_events
WHERE user_session IS NOT NULL AND event_type IN ('cart', 'purchase')
