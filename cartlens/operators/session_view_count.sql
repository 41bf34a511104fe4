-- View events per session.
SELECT user_session, CAST(sum(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS BIGINT) AS num_views_session
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
