-- Rows per session.
SELECT user_session, count(*) AS n_events FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
