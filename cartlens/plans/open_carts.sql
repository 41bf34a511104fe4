WITH last AS (
  SELECT user_id, product_id, user_session, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS cart_time, price, event_type
  FROM shop_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND user_session IS NOT NULL
    AND event_type IN ('cart', 'remove_from_cart', 'purchase')
  QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC,
    CASE event_type WHEN 'purchase' THEN 0 WHEN 'remove_from_cart' THEN 1 ELSE 2 END, user_session, price) = 1
)
SELECT l.user_id, l.product_id, l.user_session, l.cart_time, l.price, s.score
FROM last l
LEFT JOIN (SELECT * FROM {{stored_model_score}} WHERE model_id = 'gbt_tuned') s
  ON s.user_session = l.user_session AND s.product_id = l.product_id
WHERE l.event_type = 'cart'
