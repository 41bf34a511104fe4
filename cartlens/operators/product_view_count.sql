-- View events per session and product.
SELECT user_session, product_id, CAST(sum(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS BIGINT) AS num_views_product
FROM shop_events WHERE user_session IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_session, product_id
