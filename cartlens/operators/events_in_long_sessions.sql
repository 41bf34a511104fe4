WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
, m AS (
  SELECT user_session, count(*) AS n_events, min(ts) AS first_time, max(ts) AS last_time,
         CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS span_seconds
  FROM e GROUP BY user_session HAVING count(*) > 1)
-- Every row of sessions spanning more than an hour.
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM shop_events WHERE user_session IN (SELECT user_session FROM m WHERE span_seconds > 3600)
