-- Whether each product of a session was bought in it.
SELECT user_session, product_id, CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS purchased
FROM shop_events WHERE user_session IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_session, product_id
