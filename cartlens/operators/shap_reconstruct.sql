-- Base value plus contributions must equal the walked log-odds of each row.
WITH RECURSIVE enc AS {{encoded_training_rows}},
vals AS (
  SELECT k_session AS user_session, k_product AS product_id, feature, value FROM (
    SELECT user_session AS k_session, product_id AS k_product,
           CAST(product_id AS DOUBLE) AS product_id, CAST(price AS DOUBLE) AS price, CAST(brand AS DOUBLE) AS brand,
           CAST(category AS DOUBLE) AS category, CAST(sub_category AS DOUBLE) AS sub_category,
           CAST(num_views_session AS DOUBLE) AS num_views_session, CAST(num_views_product AS DOUBLE) AS num_views_product,
           CAST(hour AS DOUBLE) AS hour, CAST(minute AS DOUBLE) AS minute, CAST(weekday AS DOUBLE) AS weekday,
           CAST(duration AS DOUBLE) AS duration, CAST(num_prev_sessions AS DOUBLE) AS num_prev_sessions,
           CAST(num_prev_product_views AS DOUBLE) AS num_prev_product_views
    FROM enc) w
  UNPIVOT INCLUDE NULLS (value FOR feature IN (product_id, price, brand, category, sub_category, num_views_session,
    num_views_product, hour, minute, weekday, duration, num_prev_sessions, num_prev_product_views))),
nodes AS (SELECT DISTINCT * FROM tree_nodes),
walk(model_id, user_session, product_id, tree_id, node_id) AS (
  SELECT m.model_id, e.user_session, e.product_id, r.tree_id, 0
  FROM enc e CROSS JOIN tree_models m JOIN (SELECT DISTINCT model_id, tree_id FROM nodes) r ON r.model_id = m.model_id
  UNION ALL
  SELECT w.model_id, w.user_session, w.product_id, w.tree_id,
         CASE WHEN n.left_child IS NULL THEN n.right_child
              WHEN n.right_child IS NULL THEN n.left_child
              WHEN n.feature IS NULL OR n.threshold IS NULL OR v.value IS NULL OR isnan(v.value)
                THEN CASE WHEN n.default_left THEN n.left_child ELSE n.right_child END
              WHEN v.value <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  LEFT JOIN vals v ON v.user_session = w.user_session AND v.product_id = w.product_id AND v.feature = n.feature
  WHERE n.left_child IS NOT NULL OR n.right_child IS NOT NULL),
scored AS (
  SELECT w.model_id, w.user_session, w.product_id, m.init_score + sum(coalesce(n.value, 0)) AS log_odds
  FROM walk w
  JOIN nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
    AND n.left_child IS NULL AND n.right_child IS NULL
  JOIN tree_models m ON m.model_id = w.model_id
  GROUP BY w.model_id, w.user_session, w.product_id, m.init_score)
SELECT model_id, user_session, product_id, log_odds, 1 / (1 + exp(-log_odds)) AS probability FROM scored
