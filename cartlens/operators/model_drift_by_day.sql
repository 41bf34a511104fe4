-- Per stored model and UTC day of each training row's first cart or purchase:
-- rows, positive labels, label rate, mean score and mean score minus label rate.
WITH days AS (
  SELECT user_session, product_id,
         CAST(min(strptime(event_time, '%Y-%m-%d %H:%M:%S UTC')) AS DATE) AS day
  FROM shop_events
  WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('cart', 'purchase')
  GROUP BY user_session, product_id),
s AS (SELECT * FROM {{stored_model_score}} WHERE score IS NOT NULL)
SELECT s.model_id, d.day, count(*) AS n_rows, sum(s.label) AS n_positive,
       sum(s.label) / count(*)::DOUBLE AS label_rate, avg(s.score) AS mean_score,
       avg(s.score) - sum(s.label) / count(*)::DOUBLE AS score_gap
FROM s JOIN days d USING (user_session, product_id)
GROUP BY s.model_id, d.day
