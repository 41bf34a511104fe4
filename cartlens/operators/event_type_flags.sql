-- Session rows with 0/1 purchase and view flags.
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
  CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END AS is_purchase,
  CASE WHEN event_type = 'view' THEN 1 ELSE 0 END AS is_view
FROM shop_events WHERE user_session IS NOT NULL
