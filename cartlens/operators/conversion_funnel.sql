-- Sessions that viewed, carted and bought per UTC day and top-level category.
WITH e AS (
  SELECT CAST(strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS DATE) AS day,
         coalesce(string_split(category_code, '.')[1], 'unknown') AS category, user_session, event_type
  FROM shop_events WHERE user_session IS NOT NULL AND product_id IS NOT NULL),
s AS (
  SELECT day, category, user_session, coalesce(bool_or(event_type = 'view'), false) AS v,
         coalesce(bool_or(event_type = 'cart'), false) AS k, coalesce(bool_or(event_type = 'purchase'), false) AS b
  FROM e GROUP BY day, category, user_session),
c AS (
  SELECT day, category, count(*) FILTER (WHERE v) AS n_viewing_sessions, count(*) FILTER (WHERE k) AS n_carting_sessions,
         count(*) FILTER (WHERE b) AS n_buying_sessions, count(*) FILTER (WHERE v AND k) AS vk, count(*) FILTER (WHERE k AND b) AS kb
  FROM s GROUP BY day, category)
SELECT day, category, n_viewing_sessions, n_carting_sessions, n_buying_sessions,
       CASE WHEN n_viewing_sessions = 0 THEN 0.0 ELSE vk / n_viewing_sessions::DOUBLE END AS cart_rate,
       CASE WHEN n_carting_sessions = 0 THEN 0.0 ELSE kb / n_carting_sessions::DOUBLE END AS purchase_rate
FROM c
