WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
-- Earlier carting sessions of the same user, by first cart time then session id.
, f AS (
  SELECT user_id, user_session, min(ts) AS first_time FROM e
  WHERE event_type IN ('cart', 'purchase') AND product_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY user_id, user_session)
SELECT a.user_id, a.user_session, a.first_time, CAST(count(b.user_session) AS BIGINT) AS num_prev_sessions
FROM f a LEFT JOIN f b ON a.user_id = b.user_id
  AND (b.first_time < a.first_time OR (b.first_time = a.first_time AND b.user_session < a.user_session))
GROUP BY a.user_id, a.user_session, a.first_time
