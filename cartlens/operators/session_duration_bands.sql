WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
, m AS (
  SELECT user_session, count(*) AS n_events, min(ts) AS first_time, max(ts) AS last_time,
         CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS span_seconds
  FROM e GROUP BY user_session HAVING count(*) > 1)
-- Duration bands of multi-event sessions.
SELECT user_session, span_seconds, span_seconds <= 3600 AS within_hour, span_seconds < 3600 AS under_hour,
       span_seconds > 3600 AS over_hour FROM m
