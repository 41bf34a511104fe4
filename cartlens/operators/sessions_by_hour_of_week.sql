-- Active, carting and buying sessions per UTC weekday (Monday 0) and hour of day.
WITH e AS (
  SELECT strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts, user_session, event_type
  FROM shop_events WHERE user_session IS NOT NULL AND event_time IS NOT NULL),
s AS (
  SELECT isodow(ts) - 1 AS weekday, hour(ts) AS hour, user_session, count(*) AS n,
         coalesce(bool_or(event_type = 'cart'), false) AS k, coalesce(bool_or(event_type = 'purchase'), false) AS b
  FROM e GROUP BY 1, 2, 3),
c AS (
  SELECT weekday, hour, sum(n)::BIGINT AS n_events, count(*) AS n_active_sessions, count(*) FILTER (WHERE k) AS n_carting_sessions,
         count(*) FILTER (WHERE b) AS n_buying_sessions, count(*) FILTER (WHERE k AND b) AS kb
  FROM s GROUP BY weekday, hour)
SELECT weekday, hour, n_events, n_active_sessions, n_carting_sessions, n_buying_sessions,
       CASE WHEN n_carting_sessions = 0 THEN 0.0 ELSE kb / n_carting_sessions::DOUBLE END AS purchase_rate
FROM c
