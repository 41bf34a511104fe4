-- Expected log-odds of each stored model: init score plus cover-weighted leaf values.
WITH nodes AS (SELECT DISTINCT * FROM tree_nodes),
roots AS (SELECT model_id, tree_id, cover AS root_cover FROM nodes WHERE node_id = 0)
SELECT m.model_id, m.init_score + coalesce(sum(n.value * n.cover / r.root_cover), 0) AS base_value
FROM tree_models m
LEFT JOIN nodes n ON n.model_id = m.model_id AND n.left_child IS NULL AND n.right_child IS NULL AND n.value IS NOT NULL
LEFT JOIN roots r ON r.model_id = n.model_id AND r.tree_id = n.tree_id
GROUP BY m.model_id, m.init_score
