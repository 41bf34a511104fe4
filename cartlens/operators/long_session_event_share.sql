WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
, m AS (
  SELECT user_session, count(*) AS n_events, min(ts) AS first_time, max(ts) AS last_time,
         CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS span_seconds
  FROM e GROUP BY user_session HAVING count(*) > 1)
-- Share of each event type among rows of sessions spanning more than an hour.
, c AS (SELECT event_type, count(*) AS n_events FROM shop_events
        WHERE user_session IN (SELECT user_session FROM m WHERE span_seconds > 3600) AND event_type IS NOT NULL
        GROUP BY event_type)
SELECT event_type, n_events, n_events / (SELECT sum(n_events) FROM c)::DOUBLE AS share FROM c
