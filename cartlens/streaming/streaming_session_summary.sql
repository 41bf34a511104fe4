-- Per-session counts and time bounds over the whole clickstream.
WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
SELECT user_session, count(*) AS n_events, count(*) FILTER (WHERE event_type = 'view') AS n_views,
       count(*) FILTER (WHERE event_type = 'cart') AS n_carts, count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
       min(ts) AS first_time, max(ts) AS last_time, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS span_seconds
FROM e GROUP BY user_session
