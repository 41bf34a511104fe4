WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
-- First and last event time of every session.
SELECT user_session, min(ts) AS first_time, max(ts) AS last_time FROM e GROUP BY user_session
