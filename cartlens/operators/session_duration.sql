WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
-- Full span, span in minutes and within-day span of every session.
SELECT user_session, span AS span_seconds, span / 60.0 AS span_minutes, span % 86400 AS wrapped_seconds
FROM (SELECT user_session, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS span FROM e GROUP BY user_session) s
